WITH descriptions AS (
    SELECT 'agent_tools' AS table_name, tool_id AS asset_id, agent_internal_id, updated_ts,
        ['tool_name', 'mcp_server_id'] AS names, [tool_name, mcp_server_id] AS given
    FROM agent_tools
    UNION ALL
    SELECT 'agent_ai_models', ai_model_id, agent_internal_id, updated_ts,
        ['model_name', 'model_provider', 'model_version'], [model_name, model_provider, model_version]
    FROM agent_ai_models
    UNION ALL
    SELECT 'agent_business_applications', business_application_id, agent_internal_id, updated_ts,
        ['application_name', 'business_owner', 'criticality'], [application_name, business_owner, criticality]
    FROM agent_business_applications
    UNION ALL
    SELECT 'agent_business_processes', business_process_id, agent_internal_id, updated_ts,
        ['process_name', 'process_owner', 'criticality'], [process_name, process_owner, criticality]
    FROM agent_business_processes
    UNION ALL
    SELECT 'agent_ai_use_cases', identifier, agent_internal_id, updated_ts,
        ['name', 'priority', 'status'], [name, priority, status]
    FROM agent_ai_use_cases
), votes AS (
    SELECT table_name, asset_id, unnest(names) AS field_name, lower(trim(unnest(given), ' ')) AS value
    FROM (
        SELECT * FROM descriptions WHERE asset_id IS NOT NULL AND agent_internal_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY table_name, asset_id, agent_internal_id
            ORDER BY updated_ts DESC, given[1] DESC, given[2] DESC, given[3] DESC) = 1)
)
SELECT table_name, asset_id, field_name, count(*) AS value_count,
    first(value ORDER BY voters DESC, value DESC) AS leading_value, max(voters) AS agreeing_agent_count,
    (sum(voters) - max(voters))::BIGINT AS dissenting_agent_count
FROM (SELECT *, count(*) AS voters FROM votes WHERE value <> '' GROUP BY ALL)
GROUP BY ALL HAVING count(*) > 1
