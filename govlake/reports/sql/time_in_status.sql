WITH steps AS (
    SELECT agent_internal_id, status, lead(event_ts) OVER trail IS NULL AS is_last,
        epoch_us(coalesce(lead(event_ts) OVER trail, TIMESTAMPTZ '2025-04-01 00:00:00+00')) - epoch_us(event_ts) AS micros,
        row_number() OVER trail
            - row_number() OVER (PARTITION BY agent_internal_id, status ORDER BY event_ts, governance_event_id) AS spell
    FROM governance_events
    WHERE agent_internal_id IS NOT NULL AND status IS NOT NULL AND event_ts < TIMESTAMPTZ '2025-04-01 00:00:00+00'
    WINDOW trail AS (PARTITION BY agent_internal_id ORDER BY event_ts, governance_event_id)
)
SELECT agent_internal_id, status, sum(micros)::BIGINT AS total_micros, count(*) AS spell_count,
    max(micros)::BIGINT AS longest_spell_micros, bool_or(is_last) AS is_latest
FROM (SELECT agent_internal_id, status, spell, sum(micros) AS micros, bool_or(is_last) AS is_last FROM steps GROUP BY ALL)
GROUP BY ALL
