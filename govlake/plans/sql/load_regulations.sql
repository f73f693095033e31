SELECT source_system, agent_id,
    item ->> 'name' AS name,
    item ->> 'jurisdiction' AS jurisdiction,
    item ->> 'requirement' AS requirement,
    item ->> 'type' AS type,
    item ->> 'regulatory_authority' AS regulatory_authority,
    created_ts, updated_ts
FROM newest_items WHERE section = 'regulations'
