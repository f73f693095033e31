SELECT source_system, agent_id, item_key[1] AS mcp_server_id, item ->> 'name' AS server_name,
    (SELECT count(*) FROM newest_items
        WHERE ingest_id = s.ingest_id AND section = 'tools' AND (item ->> 'mcp_server_id') = s.item_key[1]) AS tool_count,
    (SELECT count(*) FROM newest_items
        WHERE ingest_id = s.ingest_id AND section = 'prompt_templates' AND (item ->> 'mcp_server_id') = s.item_key[1]
    ) AS prompt_count,
    (SELECT count(*) FROM newest_resources AS r WHERE r.mcp_server_id = s.item_key[1]) AS resource_count
FROM newest_items AS s WHERE section = 'mcp_servers'
