WITH steps AS (
    SELECT agent_internal_id, event_ts, governance_event_id, lower(trim(status, ' ')) = 'open' AS opens
    FROM governance_events
    WHERE agent_internal_id IS NOT NULL AND event_ts < TIMESTAMPTZ '2025-04-01 00:00:00+00'
        AND lower(trim(event_type, ' ')) = 'incident' AND lower(trim(status, ' ')) IN ('open', 'closed')
), episodes AS (
    SELECT *, count(*) FILTER (NOT opens) OVER (
        PARTITION BY agent_internal_id ORDER BY event_ts DESC, governance_event_id DESC) AS closures_ahead
    FROM steps
)
SELECT agent_internal_id, first(governance_event_id ORDER BY event_ts, governance_event_id) AS opening_event_id,
    min(event_ts) AS opened_ts, max(event_ts) FILTER (NOT opens) AS closed_ts,
    epoch_us(coalesce(closed_ts, TIMESTAMPTZ '2025-04-01 00:00:00+00')) - epoch_us(opened_ts) AS open_micros
FROM episodes GROUP BY agent_internal_id, closures_ahead HAVING bool_or(opens)
