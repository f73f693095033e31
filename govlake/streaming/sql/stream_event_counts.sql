SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, event_type, status, count(*) AS event_count
FROM (
    SELECT *, to_timestamp((floor(epoch(event_ts) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM governance_events WHERE event_ts IS NOT NULL)
GROUP BY ALL
