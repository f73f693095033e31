WITH observed AS (
    SELECT source_system, agent_id, ingested_at, struct_pack(
        access_scope := part ->> 'access_scope',
        memory_type := part ->> 'memory_type',
        data_freshness_policy := part ->> 'data_freshness_policy',
        autonomy_level := part ->> 'autonomy_level',
        reasoning_model := part ->> 'reasoning_model',
        human_in_the_loop_flag := CASE (part -> 'human_in_the_loop_flag')::VARCHAR
            WHEN 'true' THEN true WHEN 'false' THEN false END,
        execution_mode := part ->> 'execution_mode') AS fields
    FROM (SELECT *, card -> 'configuration' AS part FROM card_per_instant)
), starts AS (
    SELECT * FROM observed
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY source_system, agent_id ORDER BY ingested_at)
)
SELECT source_system, agent_id, ingested_at AS valid_from_ts, fields.*,
    lead(ingested_at) OVER versions AS valid_to_ts, lead(ingested_at) OVER versions IS NULL AS is_current
FROM starts WINDOW versions AS (PARTITION BY source_system, agent_id ORDER BY ingested_at)
