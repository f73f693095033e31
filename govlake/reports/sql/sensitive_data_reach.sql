WITH RECURSIVE reached (data_class, object_id, hops, origin_object_id) USING KEY (data_class, object_id) AS (
    SELECT data_class, dst, 1, min(src)
    FROM (
        SELECT src, dst, unnest(['pii', 'phi', 'pci']) AS data_class,
            unnest([contains_pii, contains_phi, contains_pci]) AS flagged
        FROM lineage_edges)
    WHERE flagged GROUP BY data_class, dst
    UNION ALL
    SELECT r.data_class, dst, min(r.hops) + 1, min(r.origin_object_id)
    FROM reached AS r JOIN lineage_edges ON src = r.object_id
    ANTI JOIN recurring.reached AS seen ON seen.data_class = r.data_class AND seen.object_id = dst
    GROUP BY r.data_class, dst
)
SELECT * FROM reached
