SELECT source_system, agent_id,
    item ->> 'identifier' AS identifier,
    item ->> 'name' AS name,
    item ->> 'url' AS url,
    item ->> 'version_number' AS version_number,
    item ->> 'status' AS status,
    CASE WHEN regexp_full_match(item ->> 'last_updated_ts', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN try_cast(item ->> 'last_updated_ts' AS TIMESTAMPTZ) END AS last_updated_ts,
    created_ts, updated_ts
FROM newest_items WHERE section = 'mcp_servers'
