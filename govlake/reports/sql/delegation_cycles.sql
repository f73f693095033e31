WITH RECURSIVE reachable AS (
    SELECT src AS origin, dst AS node FROM delegation_links
    UNION
    SELECT origin, dst FROM reachable JOIN delegation_links ON src = node
)
SELECT there.origin AS agent_internal_id, min(there.node) AS ring_id, count(*) AS ring_size
FROM reachable AS there JOIN reachable AS back ON back.origin = there.node AND back.node = there.origin
GROUP BY there.origin
