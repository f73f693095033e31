WITH marked AS (
    SELECT *, source_system = 'studio-west' AND ingested_at >= TIMESTAMPTZ '2025-03-20 00:00:00+00'
        AND ingested_at < TIMESTAMPTZ '2025-03-28 00:00:00+00' AS is_withdrawn
    FROM valid_cards
), remaining AS (
    SELECT source_system, agent_id, ingested_at, card, [
        card ->> '$.configuration.access_scope', card ->> '$.configuration.memory_type',
        card ->> '$.configuration.data_freshness_policy', card ->> '$.configuration.autonomy_level',
        card ->> '$.configuration.reasoning_model', card ->> '$.configuration.execution_mode',
        CASE (card -> '$.configuration.human_in_the_loop_flag')::VARCHAR
            WHEN 'true' THEN 'true' WHEN 'false' THEN 'false' END] AS fields
    FROM marked WHERE NOT is_withdrawn
    QUALIFY row_number() OVER (PARTITION BY source_system, agent_id, ingested_at ORDER BY ingest_id DESC) = 1
), runs AS (
    SELECT source_system, agent_id, count(*) AS run_count, max(ingested_at) AS config_from_ts
    FROM (
        SELECT * FROM remaining
        QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY source_system, agent_id ORDER BY ingested_at))
    GROUP BY ALL
), last_cards AS (
    SELECT source_system, agent_id, card ->> 'agent_name' AS agent_name,
        list_unique(json_extract_string(card, '$.tools[*].tool_id')) AS tools
    FROM remaining QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source_system, agent_id)
)
SELECT source_system, agent_id, withdrawn_count, coalesce(run_count, 0) AS config_version_count, config_from_ts,
    agent_name, coalesce(tools, 0)::BIGINT AS tool_count
FROM (SELECT source_system, agent_id, count(*) FILTER (is_withdrawn) AS withdrawn_count FROM marked GROUP BY ALL)
LEFT JOIN runs USING (source_system, agent_id)
LEFT JOIN last_cards USING (source_system, agent_id)
