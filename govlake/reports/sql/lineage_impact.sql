WITH RECURSIVE walks AS (
    SELECT DISTINCT src AS object_id, src AS node, 0 AS hops FROM lineage_edges
    UNION
    SELECT object_id, dst, hops + 1 FROM walks JOIN lineage_edges ON src = node WHERE hops < 5
), distances AS (
    SELECT object_id, node, min(hops) AS hops FROM walks GROUP BY ALL
)
SELECT * FROM (
    SELECT object_id, count(*) FILTER (hops = 1) AS direct_object_count,
        count(*) FILTER (hops > 0) AS downstream_object_count, max(hops) AS farthest_hops
    FROM distances GROUP BY ALL
) JOIN (
    SELECT object_id, count(DISTINCT agent_internal_id) AS affected_agent_count
    FROM distances JOIN lineage_edges ON src = node WHERE hops <= 4 GROUP BY ALL
) USING (object_id)
