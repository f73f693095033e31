SELECT source_system, agent_id,
    item ->> 'identifier' AS identifier,
    item ->> 'name' AS name,
    item ->> 'type' AS type,
    item ->> 'status' AS status,
    item ->> 'description' AS description,
    created_ts, updated_ts
FROM newest_items WHERE section = 'memories'
