WITH RECURSIVE nearest (agent_internal_id, data_class, hops, holder_internal_id) USING KEY (agent_internal_id, data_class) AS (
    SELECT agent_internal_id, data_class, 0, agent_internal_id
    FROM (
        SELECT agent_internal_id, unnest(['pii', 'phi', 'pci']) AS data_class,
            unnest([contains_pii, contains_phi, contains_pci]) AS holds
        FROM agent_sensitivity)
    WHERE holds
    UNION ALL
    SELECT src, n.data_class, min(n.hops) + 1, min(n.holder_internal_id)
    FROM nearest AS n JOIN delegation_links ON dst = n.agent_internal_id
    ANTI JOIN recurring.nearest AS seen ON seen.agent_internal_id = src AND seen.data_class = n.data_class
    GROUP BY src, n.data_class
)
SELECT * FROM nearest WHERE hops > 0
