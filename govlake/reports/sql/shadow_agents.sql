SELECT source_system, agent_id, count(DISTINCT ingest_id) AS card_count,
    count(DISTINCT risk_assessment_id) AS assessment_count, count(DISTINCT governance_event_id) AS event_count,
    min(ingested_at) AS first_seen_ts, max(ingested_at) AS last_seen_ts
FROM (
    SELECT source_system, agent_id, ingested_at, ingest_id FROM valid_cards
    UNION ALL BY NAME SELECT source_system, agent_id, ingested_at, risk_assessment_id FROM assessment_feed
    UNION ALL BY NAME SELECT source_system, agent_id, ingested_at, governance_event_id FROM governance_feed)
ANTI JOIN agents USING (source_system, agent_id)
WHERE trim(source_system, ' ') <> '' AND trim(agent_id, ' ') <> '' GROUP BY ALL
