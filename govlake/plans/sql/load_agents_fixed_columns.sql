SELECT source_system, agent_id, ingested_at AS valid_from_ts, header.*, payload_hash AS source_hash,
    lead(ingested_at) OVER versions AS valid_to_ts, lead(ingested_at) OVER versions IS NULL AS is_current
FROM (
    SELECT * FROM card_headers
    QUALIFY header IS DISTINCT FROM lag(header) OVER (PARTITION BY source_system, agent_id ORDER BY ingested_at))
WINDOW versions AS (PARTITION BY source_system, agent_id ORDER BY ingested_at)
