SELECT governance_event_id, e.agent_internal_id, event_type, event_ts, status, valid_from_ts AS config_valid_from_ts,
    autonomy_level, access_scope, execution_mode, human_in_the_loop_flag
FROM governance_events AS e LEFT JOIN agent_configurations AS c
    ON c.agent_internal_id = e.agent_internal_id AND valid_from_ts <= event_ts
    AND coalesce(valid_to_ts, 'infinity') > event_ts
QUALIFY row_number() OVER (
    PARTITION BY governance_event_id
    ORDER BY valid_from_ts DESC, autonomy_level DESC, access_scope DESC, execution_mode DESC, human_in_the_loop_flag DESC) = 1
