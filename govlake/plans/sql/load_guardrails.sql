SELECT source_system, agent_id,
    item ->> 'name' AS name,
    item ->> 'description' AS description,
    item ->> 'model' AS model,
    created_ts, updated_ts
FROM newest_items WHERE section = 'guardrails'
