WITH RECURSIVE objects AS (
    SELECT object_id, bool_or(contains_pii OR contains_phi OR contains_pci) IS TRUE AS sensitive
    FROM (SELECT *, unnest([source_object_id, target_object_id]) AS object_id FROM agent_data_sources)
    WHERE object_id IS NOT NULL GROUP BY ALL
), neighbours AS (
    SELECT * FROM (SELECT src, dst FROM lineage_edges UNION SELECT dst, src FROM lineage_edges)
), labels (object_id, component_id) USING KEY (object_id) AS (
    SELECT object_id, object_id FROM objects
    UNION ALL
    SELECT dst, min(offered.component_id)
    FROM labels AS offered JOIN neighbours ON src = offered.object_id JOIN recurring.labels AS held ON held.object_id = dst
    WHERE offered.component_id < held.component_id GROUP BY dst
)
SELECT object_id, component_id, count(*) OVER component AS component_size,
    bool_or(sensitive) OVER component AS has_sensitive_data
FROM labels JOIN objects USING (object_id) WINDOW component AS (PARTITION BY component_id)
