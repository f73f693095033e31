SELECT item_key[1] AS name, item_key[2] AS jurisdiction, count(DISTINCT ingest_id) AS agents_in_scope,
    count(DISTINCT ingest_id) FILTER (has_control) AS agents_with_control,
    count(DISTINCT item_key[3]) AS requirement_count, agents_with_control / agents_in_scope AS coverage
FROM (SELECT *, bool_or(section = 'controls') OVER (PARTITION BY ingest_id) AS has_control FROM newest_items)
WHERE section = 'regulations' GROUP BY 1, 2
