WITH versions AS (
    SELECT agent_internal_id, valid_from_ts, [access_scope, memory_type, data_freshness_policy, autonomy_level,
        reasoning_model, human_in_the_loop_flag::VARCHAR, execution_mode] AS settings
    FROM agent_configurations WHERE agent_internal_id IS NOT NULL AND valid_from_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY agent_internal_id, valid_from_ts ORDER BY access_scope DESC, memory_type DESC,
            data_freshness_policy DESC, autonomy_level DESC, reasoning_model DESC, human_in_the_loop_flag DESC,
            execution_mode DESC) = 1
)
SELECT * FROM (
    SELECT agent_internal_id, valid_from_ts AS changed_at,
        unnest(['access_scope', 'memory_type', 'data_freshness_policy', 'autonomy_level', 'reasoning_model',
            'human_in_the_loop_flag', 'execution_mode']) AS field_name,
        unnest(earlier) AS old_value, unnest(settings) AS new_value
    FROM (SELECT *, lag(settings) OVER (PARTITION BY agent_internal_id ORDER BY valid_from_ts) AS earlier FROM versions)
    WHERE earlier IS NOT NULL)
WHERE old_value IS DISTINCT FROM new_value
