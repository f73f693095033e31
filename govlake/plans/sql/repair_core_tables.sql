WITH stored (table_name, whole_row, agent, item_key, start_ts, is_current, updated_ts, valid_to_ts) AS (
    SELECT 'agents', to_json(t), agent_internal_id, NULL, valid_from_ts, is_current, updated_ts, valid_to_ts
    FROM agents AS t
    UNION ALL
    SELECT 'agent_configurations', to_json(t), agent_internal_id, NULL, valid_from_ts, is_current, updated_ts,
        valid_to_ts
    FROM agent_configurations AS t
    UNION ALL
    SELECT 'agent_identifications', to_json(t), agent_internal_id, NULL, coalesce(created_ts, updated_ts), is_current,
        updated_ts, NULL
    FROM agent_identifications AS t
    UNION ALL
    SELECT *, NULL, NULL, NULL, NULL FROM (
        SELECT 'agent_tools', to_json(t), agent_internal_id, tool_id FROM agent_tools AS t
        UNION ALL SELECT 'agent_ai_models', to_json(t), agent_internal_id, ai_model_id FROM agent_ai_models AS t
        UNION ALL SELECT 'agent_data_sources', to_json(t), agent_internal_id, relationship_id
        FROM agent_data_sources AS t
        UNION ALL SELECT 'agent_business_applications', to_json(t), agent_internal_id, business_application_id
        FROM agent_business_applications AS t
        UNION ALL SELECT 'agent_business_processes', to_json(t), agent_internal_id, business_process_id
        FROM agent_business_processes AS t
        UNION ALL SELECT 'agent_ai_use_cases', to_json(t), agent_internal_id, identifier FROM agent_ai_use_cases AS t)
), counted AS (
    SELECT *, count(*) AS copies FROM stored GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (SELECT 1 FROM agents WHERE agent_internal_id = agent) THEN 'orphan'
        WHEN item_key IS NULL AND start_ts IS NULL THEN 'keyless'
        WHEN row_number() OVER (PARTITION BY table_name, agent, item_key, start_ts
            ORDER BY is_current DESC, updated_ts DESC, valid_to_ts DESC) > 1 THEN 'superseded'
        ELSE 'kept' END AS verdict
    FROM counted
), ordered AS (
    SELECT *, lead(start_ts) OVER (PARTITION BY table_name, agent, verdict ORDER BY start_ts) AS next_ts FROM judged
)
SELECT table_name, sum(copies)::BIGINT AS rows_before, sum(copies - 1)::BIGINT AS copy_count,
    count(*) FILTER (verdict = 'orphan') AS orphan_count,
    count(*) FILTER (verdict = 'keyless') AS keyless_count,
    count(*) FILTER (verdict = 'superseded') AS superseded_count,
    count(*) FILTER (verdict = 'kept' AND next_ts IS NOT NULL AND (is_current IS NOT FALSE
        OR table_name <> 'agent_identifications' AND valid_to_ts IS DISTINCT FROM next_ts)) AS mended_count,
    count(*) FILTER (verdict = 'kept') AS rows_after
FROM ordered GROUP BY table_name
