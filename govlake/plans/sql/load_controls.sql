SELECT source_system, agent_id,
    item ->> 'identifier' AS identifier,
    item ->> 'name' AS name,
    item ->> 'objective' AS objective,
    item ->> 'domain' AS domain,
    created_ts, updated_ts
FROM newest_items WHERE section = 'controls'
