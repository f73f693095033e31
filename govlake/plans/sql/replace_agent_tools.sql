WITH refreshed AS (
    SELECT * FROM (
        SELECT agent_internal_id, ingest_id, ingested_at FROM newest_cards JOIN registered_agents USING (source_system, agent_id)
        QUALIFY row_number() OVER (PARTITION BY agent_internal_id ORDER BY ingested_at DESC, ingest_id DESC) = 1) AS c
    WHERE NOT EXISTS (SELECT 1 FROM agent_tools WHERE agent_internal_id = c.agent_internal_id AND updated_ts >= c.ingested_at)
)
SELECT agent_internal_id, tool_id, agent_id, tool_name, tool_description, delegation_possible, allowed_delegates,
    input_schema_json_text, output_schema_json_text, default_config_json_text, mcp_server_id, created_ts, updated_ts
FROM agent_tools ANTI JOIN refreshed USING (agent_internal_id)
UNION ALL
SELECT r.agent_internal_id, item_key[1], agent_id, item ->> 'tool_name', item ->> 'tool_description',
    CASE (item -> 'delegation_possible')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END,
    item ->> 'allowed_delegates', item ->> 'input_schema_json_text', item ->> 'output_schema_json_text',
    item ->> 'default_config_json_text', item ->> 'mcp_server_id',
    coalesce(
        (SELECT min(created_ts) FROM agent_tools WHERE agent_internal_id = r.agent_internal_id AND tool_id = item_key[1]),
        r.ingested_at),
    r.ingested_at
FROM refreshed AS r JOIN newest_items USING (ingest_id) WHERE section = 'tools'
