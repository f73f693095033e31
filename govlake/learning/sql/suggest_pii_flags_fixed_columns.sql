SELECT agent_internal_id, relationship_id, bool_or(contains_pii) AS declared_pii
FROM agent_data_sources WHERE agent_internal_id IS NOT NULL AND relationship_id IS NOT NULL GROUP BY ALL
