WITH agent_ids (table_name, agent_internal_id) AS (
    SELECT 'assessment_feed', agent_internal_id FROM assessment_feed
    UNION ALL SELECT 'governance_feed', agent_internal_id FROM governance_feed
    UNION ALL SELECT 'agent_configurations', agent_internal_id FROM agent_configurations
    UNION ALL SELECT 'agent_identifications', agent_internal_id FROM agent_identifications
    UNION ALL SELECT 'agent_tools', agent_internal_id FROM agent_tools
    UNION ALL SELECT 'agent_ai_models', agent_internal_id FROM agent_ai_models
    UNION ALL SELECT 'agent_data_sources', agent_internal_id FROM agent_data_sources
    UNION ALL SELECT 'agent_business_applications', agent_internal_id FROM agent_business_applications
    UNION ALL SELECT 'agent_business_processes', agent_internal_id FROM agent_business_processes
    UNION ALL SELECT 'agent_ai_use_cases', agent_internal_id FROM agent_ai_use_cases
), uses AS (
    SELECT table_name, 'agent_internal_id' AS column_name, agent_internal_id AS id,
        EXISTS (SELECT 1 FROM agents WHERE agent_internal_id = used.agent_internal_id) AS found
    FROM agent_ids AS used
    UNION ALL
    SELECT 'agent_data_sources', 'parent_relationship_id', parent_relationship_id, EXISTS (
        SELECT 1 FROM agent_data_sources
        WHERE agent_internal_id = child.agent_internal_id AND relationship_id = child.parent_relationship_id)
    FROM agent_data_sources AS child
    UNION ALL
    SELECT 'card_deliveries', section || '.mcp_server_id', item ->> 'mcp_server_id',
        list_contains(json_extract_string(card, '$.mcp_servers[*].identifier'), item ->> 'mcp_server_id') IS TRUE
    FROM card_items JOIN newest_cards USING (ingest_id) WHERE section IN ('tools', 'prompt_templates')
    UNION ALL
    SELECT unnest([
        'agent_configurations', 'agent_identifications', 'agent_tools', 'agent_ai_models', 'agent_data_sources',
        'agent_business_applications', 'agent_business_processes', 'agent_ai_use_cases', 'assessment_feed', 'governance_feed'
    ]), 'agent_internal_id', NULL, NULL
    UNION ALL
    SELECT unnest(['agent_data_sources', 'card_deliveries', 'card_deliveries']),
        unnest(['parent_relationship_id', 'tools.mcp_server_id', 'prompt_templates.mcp_server_id']), NULL, NULL
)
SELECT table_name, column_name, count(id) AS reference_count, count(id) FILTER (NOT found) AS orphan_count
FROM uses GROUP BY ALL
