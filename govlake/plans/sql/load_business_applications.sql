SELECT source_system, agent_id,
    item ->> 'business_application_id' AS business_application_id,
    item ->> 'application_name' AS application_name,
    item ->> 'application_type' AS application_type,
    item ->> 'owning_team' AS owning_team,
    item ->> 'business_owner' AS business_owner,
    item ->> 'environment_name' AS environment_name,
    item ->> 'criticality' AS criticality,
    item ->> 'integration_role' AS integration_role,
    created_ts, updated_ts
FROM newest_items WHERE section = 'business_applications'
