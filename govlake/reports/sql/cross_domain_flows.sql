SELECT source_object_domain, target_object_domain, count(DISTINCT flow) AS flow_count,
    count(DISTINCT agent_internal_id) AS agent_count,
    count(DISTINCT flow) FILTER (contains_pii) AS pii_flow_count,
    count(DISTINCT flow) FILTER (contains_phi) AS phi_flow_count,
    count(DISTINCT flow) FILTER (contains_pci) AS pci_flow_count,
    flow_count - count(DISTINCT flow) FILTER (coalesce(contains_pii, contains_phi, contains_pci) IS NOT NULL)
        AS undeclared_flow_count
FROM (SELECT *, [agent_internal_id, relationship_id] AS flow FROM agent_data_sources)
WHERE agent_internal_id IS NOT NULL AND relationship_id IS NOT NULL AND source_object_domain <> target_object_domain
GROUP BY source_object_domain, target_object_domain
