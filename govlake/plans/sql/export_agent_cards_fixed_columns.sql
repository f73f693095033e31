WITH items AS (
    SELECT agent_internal_id, 'tools' AS section, tool_id AS item_key FROM agent_tools
    UNION SELECT agent_internal_id, 'ai_models', ai_model_id FROM agent_ai_models
    UNION SELECT agent_internal_id, 'data_sources', relationship_id FROM agent_data_sources
    UNION SELECT agent_internal_id, 'business_applications', business_application_id FROM agent_business_applications
    UNION SELECT agent_internal_id, 'business_processes', business_process_id FROM agent_business_processes
    UNION SELECT agent_internal_id, 'ai_use_cases', identifier FROM agent_ai_use_cases
), exported AS (
    SELECT agent_internal_id, source_system, agent_id FROM agents WHERE is_current AND agent_internal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY agent_internal_id ORDER BY valid_from_ts DESC, source_system DESC, agent_id DESC) = 1
)
SELECT exported.*, count(item_key) AS item_count FROM exported LEFT JOIN items USING (agent_internal_id) GROUP BY ALL
