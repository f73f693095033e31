SELECT source_system, agent_id,
    item ->> 'identifier' AS identifier,
    item ->> 'name' AS name,
    item ->> 'access_mechanism' AS access_mechanism,
    item ->> 'description' AS description,
    item ->> 'source_type' AS source_type,
    item ->> 'connection_string' AS connection_string,
    item ->> 'format' AS format,
    item ->> 'refresh_frequency' AS refresh_frequency,
    CASE (item -> 'is_sensitive')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS is_sensitive,
    item ->> 'owner' AS owner,
    item ->> 'status' AS status,
    created_ts, updated_ts
FROM newest_items WHERE section = 'knowledge_sources'
