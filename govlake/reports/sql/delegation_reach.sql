WITH RECURSIVE walks AS (
    SELECT src AS origin, dst AS node, 1 AS hops FROM delegation_links
    UNION
    SELECT origin, dst, hops + 1 FROM walks JOIN delegation_links ON src = node WHERE hops < 5
)
SELECT origin AS agent_internal_id, node AS delegate_internal_id, min(hops) AS hops
FROM walks WHERE origin <> node GROUP BY ALL
