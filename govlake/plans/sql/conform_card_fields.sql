WITH typed_fields (section, field, kind) AS (
    VALUES ('tools', 'delegation_possible', 'flag'), ('ai_models', 'is_primary_model', 'flag'),
        ('data_sources', 'contains_pii', 'flag'), ('data_sources', 'contains_phi', 'flag'),
        ('data_sources', 'contains_pci', 'flag'), ('knowledge_sources', 'is_sensitive', 'flag'),
        ('ai_use_cases', 'inherent_risk_classification_score', 'score'),
        ('ai_use_cases', 'residual_risk_classification_score', 'score'), ('mcp_servers', 'last_updated_ts', 'time')
), given AS (
    SELECT ingest_id, source_system, section || '.' || field AS field_path, kind, json_extract(item, '$.' || field) AS value
    FROM card_items JOIN typed_fields USING (section)
    UNION ALL
    SELECT ingest_id, source_system, path, 'flag', json_extract(card, '$.' || path)
    FROM (SELECT *, unnest(['supports_auth_ext_card', 'configuration.human_in_the_loop_flag']) AS path FROM valid_cards)
), checked AS (
    SELECT *, CASE kind
        WHEN 'flag' THEN json_type(value) <> 'BOOLEAN'
        WHEN 'score' THEN try_cast(value::VARCHAR || '' AS DECIMAL(10, 2)) IS NULL
        ELSE NOT regexp_full_match(value ->> '$', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            OR try_cast(value ->> '$' AS TIMESTAMPTZ) IS NULL END AS failed
    FROM given WHERE json_type(value) <> 'NULL'
)
SELECT source_system, field_path, count(*) AS value_count, count(*) FILTER (failed) AS failed_count,
    count(DISTINCT ingest_id) FILTER (failed) AS failed_card_count
FROM checked GROUP BY ALL
