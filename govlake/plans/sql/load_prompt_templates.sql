SELECT source_system, agent_id,
    item ->> 'identifier' AS identifier,
    item ->> 'name' AS name,
    item ->> 'description' AS description,
    item ->> 'mcp_server_id' AS mcp_server_id,
    item ->> 'arguments' AS arguments,
    created_ts, updated_ts
FROM newest_items WHERE section = 'prompt_templates'
