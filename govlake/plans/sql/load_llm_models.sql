SELECT source_system, agent_id,
    item ->> 'name' AS name,
    item ->> 'version_number' AS version_number,
    created_ts, updated_ts
FROM newest_items WHERE section = 'llm_models'
