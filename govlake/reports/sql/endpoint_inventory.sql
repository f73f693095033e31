WITH addresses AS (
    SELECT ingest_id, if(section = 'mcp_servers', 'server', 'knowledge') AS endpoint_kind,
        if(section = 'mcp_servers', item ->> 'url', item ->> 'connection_string') AS address
    FROM card_items SEMI JOIN newest_cards USING (ingest_id) WHERE section IN ('mcp_servers', 'knowledge_sources')
), parts AS (
    SELECT *, regexp_extract(
        regexp_replace(
            translate(trim(address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^jdbc:', ''),
        '^([a-z][a-z0-9+.-]*)://([^/?#;]*)', ['scheme', 'authority']) AS part
    FROM addresses WHERE address IS NOT NULL
)
SELECT endpoint_kind, nullif(part.scheme, '') AS scheme,
    nullif(regexp_replace(string_split(part.authority, '@')[-1], ':[0-9]+$', ''), '') AS host,
    count(DISTINCT ingest_id) AS agent_count,
    count(DISTINCT ingest_id) FILTER (contains(part.authority, '@')) AS agents_with_credentials
FROM parts GROUP BY ALL
