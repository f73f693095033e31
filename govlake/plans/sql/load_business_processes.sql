SELECT source_system, agent_id,
    item ->> 'business_process_id' AS business_process_id,
    item ->> 'process_name' AS process_name,
    item ->> 'process_stage' AS process_stage,
    item ->> 'process_owner' AS process_owner,
    item ->> 'business_function' AS business_function,
    item ->> 'criticality' AS criticality,
    item ->> 'integration_role' AS integration_role,
    created_ts, updated_ts
FROM newest_items WHERE section = 'business_processes'
