WITH versions AS (
    SELECT *, valid_from_ts IS NULL OR (valid_to_ts <= valid_from_ts) IS TRUE AS is_bad,
        coalesce(valid_to_ts, 'infinity') AS ends
    FROM (
        SELECT 'agents' AS table_name, *, count(*) AS copies FROM agents GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'agent_configurations' AS table_name, *, count(*) AS copies FROM agent_configurations GROUP BY ALL)
    WHERE agent_internal_id IS NOT NULL
)
SELECT table_name, agent_internal_id, count(*) FILTER (is_current) AS current_count, sum(copies - 1)::BIGINT AS copy_count,
    count(*) FILTER (is_bad) AS bad_interval_count,
    count(*) FILTER (NOT is_bad AND valid_from_ts > covered) AS gap_count,
    count(*) FILTER (NOT is_bad AND valid_from_ts < covered) AS overlap_count
FROM (
    SELECT *, max(ends) OVER (
        PARTITION BY table_name, agent_internal_id, is_bad ORDER BY valid_from_ts, ends
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM versions)
GROUP BY table_name, agent_internal_id
HAVING current_count <> 1 OR greatest(copy_count, bad_interval_count, gap_count, overlap_count) > 0
