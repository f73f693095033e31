WITH subjects AS (
    SELECT 'agent' AS subject_kind, NULL::VARCHAR AS mcp_server_id, agent_internal_id AS subject_id,
        flatten(list(tags)) AS tags
    FROM agent_identifications WHERE is_current AND agent_internal_id IS NOT NULL GROUP BY agent_internal_id
    UNION ALL
    SELECT 'resource', mcp_server_id, identifier, CASE
        WHEN NOT json_valid(written) THEN string_split(written, ',')
        WHEN json_structure(written)::VARCHAR IN ('["VARCHAR"]', '["NULL"]') THEN json_extract_string(written, '$[*]')
        ELSE string_split(written, ',') END
    FROM (SELECT *, resource ->> 'tags' AS written FROM newest_resources)
)
SELECT * REPLACE (
    coalesce(list_sort(list_distinct(list_transform(tags, lambda tag: nullif(trim(tag, ' '), '')))), []) AS tags)
FROM subjects
