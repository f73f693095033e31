WITH RECURSIVE flows AS (
    SELECT agent_internal_id, relationship_id, parent_relationship_id AS parent FROM agent_data_sources
    WHERE agent_internal_id IS NOT NULL AND relationship_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY agent_internal_id, relationship_id ORDER BY updated_ts DESC, parent DESC) = 1
), chains AS (
    SELECT agent_internal_id, relationship_id, if(parent IS NULL, 'ROOTED', 'DANGLING') AS status, [relationship_id] AS path
    FROM flows AS f
    WHERE NOT EXISTS (SELECT 1 FROM flows WHERE agent_internal_id = f.agent_internal_id AND relationship_id = f.parent)
    UNION ALL
    SELECT f.agent_internal_id, f.relationship_id, status, list_append(path, f.relationship_id)
    FROM chains AS c JOIN flows AS f ON f.agent_internal_id = c.agent_internal_id AND f.parent = c.relationship_id
)
SELECT agent_internal_id, relationship_id, coalesce(status, 'CYCLE') AS chain_status, path[1] AS root_relationship_id,
    (len(path) - 1)::INT AS depth, path
FROM flows LEFT JOIN chains USING (agent_internal_id, relationship_id)
