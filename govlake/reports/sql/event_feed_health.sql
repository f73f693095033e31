SELECT source_system, (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_day,
    count(DISTINCT governance_event_id) AS event_count, count(*) - count(DISTINCT governance_event_id) AS copy_count,
    count(DISTINCT governance_event_id) FILTER (ingested_at > event_ts + INTERVAL 1 HOUR) AS late_count,
    count(DISTINCT governance_event_id) FILTER (ingested_at < event_ts) AS future_dated_count,
    count(DISTINCT governance_event_id) FILTER (event_ts IS NULL) AS undated_count,
    count(DISTINCT governance_event_id) FILTER (agent_internal_id IS NULL) AS unattributed_count,
    max(epoch_us(ingested_at) - epoch_us(event_ts)) AS longest_lag_micros
FROM governance_feed GROUP BY ALL
