WITH steps AS (
    SELECT source_system, agent_id, ingested_at AS changed_at, ingest_id,
        lag(ingest_id) OVER (PARTITION BY source_system, agent_id ORDER BY ingested_at) AS previous_id
    FROM card_per_instant QUALIFY previous_id IS NOT NULL
), sides AS (
    SELECT source_system, agent_id, changed_at, unnest([ingest_id, previous_id]) AS ingest_id,
        unnest(['ADDED', 'REMOVED']) AS side
    FROM steps
)
SELECT source_system, agent_id, changed_at, section, listed.item_key[1] AS item_key, min(side) AS change_type
FROM sides JOIN keyed_items AS listed USING (source_system, agent_id, ingest_id)
WHERE section IN ('tools', 'ai_models', 'data_sources', 'guardrails', 'controls')
GROUP BY ALL HAVING count(DISTINCT side) = 1
