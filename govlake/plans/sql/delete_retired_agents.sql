WITH retired AS (
    SELECT DISTINCT agent_internal_id, true AS is_retired FROM agent_identifications
    WHERE is_current AND lower(trim(governance_status, ' ')) = 'retired'
), stored_rows AS (
    SELECT 'agents' AS table_name, agent_internal_id FROM agents
    UNION ALL SELECT 'agent_configurations', agent_internal_id FROM agent_configurations
    UNION ALL SELECT 'agent_identifications', agent_internal_id FROM agent_identifications
    UNION ALL SELECT 'agent_tools', agent_internal_id FROM agent_tools
    UNION ALL SELECT 'agent_ai_models', agent_internal_id FROM agent_ai_models
    UNION ALL SELECT 'agent_data_sources', agent_internal_id FROM agent_data_sources
    UNION ALL SELECT 'agent_business_applications', agent_internal_id FROM agent_business_applications
    UNION ALL SELECT 'agent_business_processes', agent_internal_id FROM agent_business_processes
    UNION ALL SELECT 'agent_ai_use_cases', agent_internal_id FROM agent_ai_use_cases
), erased_from AS (
    SELECT unnest([
        'agents', 'agent_configurations', 'agent_identifications', 'agent_tools', 'agent_ai_models', 'agent_data_sources',
        'agent_business_applications', 'agent_business_processes', 'agent_ai_use_cases']) AS table_name
)
SELECT table_name, count(stored_rows.table_name) AS rows_before, count(is_retired) AS rows_deleted,
    count(stored_rows.table_name) FILTER (is_retired IS NULL) AS rows_after,
    count(DISTINCT agent_internal_id) FILTER (is_retired IS NULL) AS agents_after
FROM erased_from LEFT JOIN stored_rows USING (table_name) LEFT JOIN retired USING (agent_internal_id)
GROUP BY table_name
