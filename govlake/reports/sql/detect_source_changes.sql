SELECT source_system, agent_id, ingest_id, payload_hash, source_hash AS stored_hash,
    CASE WHEN is_current IS NULL THEN 'NEW' WHEN source_hash = payload_hash THEN 'UNCHANGED' ELSE 'CHANGED' END AS change_type
FROM newest_cards LEFT JOIN (
    SELECT * FROM agents WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY source_system, agent_id ORDER BY valid_from_ts DESC, source_hash DESC) = 1
) USING (source_system, agent_id)
