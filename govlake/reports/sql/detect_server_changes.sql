WITH compared AS (
    SELECT source_system, agent_id, ingest_id, ingested_at >= TIMESTAMPTZ '2025-03-16 00:00:00+00' AS is_new FROM valid_cards
    QUALIFY row_number() OVER (PARTITION BY source_system, agent_id, is_new ORDER BY ingested_at DESC, ingest_id DESC) = 1
), servers AS (
    SELECT source_system, agent_id, is_new, item_key[1] AS mcp_server_id, item ->> 'version_number' AS version,
        [item ->> 'name', item ->> 'url', item ->> 'version_number', item ->> 'status', item ->> 'last_updated_ts'] AS entry
    FROM keyed_items JOIN compared USING (source_system, agent_id, ingest_id) WHERE section = 'mcp_servers'
    QUALIFY item_no = max(item_no) OVER (PARTITION BY ingest_id, item_key)
)
SELECT * FROM (
    SELECT source_system, agent_id, mcp_server_id,
        CASE WHEN earlier.entry IS NULL THEN 'NEW' WHEN later.entry IS NULL THEN 'REMOVED'
            WHEN earlier.entry IS DISTINCT FROM later.entry THEN 'CHANGED' ELSE 'UNCHANGED' END AS change_type,
        earlier.version AS old_version, later.version AS new_version
    FROM (SELECT * FROM servers WHERE NOT is_new) AS earlier
    FULL JOIN (SELECT * FROM servers WHERE is_new) AS later USING (source_system, agent_id, mcp_server_id))
SEMI JOIN (SELECT * FROM compared WHERE is_new) USING (source_system, agent_id)
