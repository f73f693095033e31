WITH moment AS (SELECT TIMESTAMPTZ '2025-02-01 00:00:00+00' AS instant)
SELECT * FROM (
    SELECT agent_internal_id, valid_from_ts AS agent_valid_from_ts, source_system, agent_id, agent_name, protocol_version,
        card_version
    FROM agents JOIN moment ON valid_from_ts <= instant AND (valid_to_ts IS NULL OR valid_to_ts > instant)
    WHERE agent_internal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY agent_internal_id ORDER BY valid_from_ts DESC, source_system DESC, agent_id DESC, agent_name DESC,
            protocol_version DESC, card_version DESC) = 1
) LEFT JOIN (
    SELECT agent_internal_id, valid_from_ts AS config_valid_from_ts, access_scope, memory_type, data_freshness_policy,
        autonomy_level, reasoning_model, human_in_the_loop_flag, execution_mode
    FROM agent_configurations JOIN moment ON valid_from_ts <= instant AND (valid_to_ts IS NULL OR valid_to_ts > instant)
    QUALIFY row_number() OVER (
        PARTITION BY agent_internal_id ORDER BY valid_from_ts DESC, access_scope DESC, memory_type DESC,
            data_freshness_policy DESC, autonomy_level DESC, reasoning_model DESC, human_in_the_loop_flag DESC,
            execution_mode DESC) = 1
) USING (agent_internal_id)
