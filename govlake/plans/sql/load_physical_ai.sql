SELECT source_system, agent_id,
    item ->> 'identifier' AS identifier,
    item ->> 'name' AS name,
    item ->> 'type' AS type,
    item ->> 'sensory_input_source' AS sensory_input_source,
    created_ts, updated_ts
FROM newest_items WHERE section = 'physical_ai'
