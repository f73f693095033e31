SELECT source_system, agent_id,
    item ->> 'tool_id' AS tool_id,
    item ->> 'tool_name' AS tool_name,
    item ->> 'tool_description' AS tool_description,
    CASE (item -> 'delegation_possible')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS delegation_possible,
    item ->> 'allowed_delegates' AS allowed_delegates,
    item ->> 'input_schema_json_text' AS input_schema_json_text,
    item ->> 'output_schema_json_text' AS output_schema_json_text,
    item ->> 'default_config_json_text' AS default_config_json_text,
    item ->> 'mcp_server_id' AS mcp_server_id,
    created_ts, updated_ts
FROM newest_items WHERE section = 'tools'
