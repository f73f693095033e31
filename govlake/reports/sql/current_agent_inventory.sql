SELECT * FROM (
    SELECT agent_internal_id, source_system, agent_id, agent_name, card_version
    FROM agents WHERE is_current AND agent_internal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY agent_internal_id
        ORDER BY valid_from_ts DESC, source_system DESC, agent_id DESC, agent_name DESC, card_version DESC) = 1
) LEFT JOIN (
    SELECT agent_internal_id, autonomy_level, access_scope, human_in_the_loop_flag FROM agent_configurations WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY agent_internal_id
        ORDER BY valid_from_ts DESC, autonomy_level DESC, access_scope DESC, human_in_the_loop_flag DESC) = 1
) USING (agent_internal_id) LEFT JOIN (
    SELECT agent_internal_id, owner, environment, cost_center, governance_status FROM agent_identifications WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY agent_internal_id
        ORDER BY created_ts DESC, owner DESC, environment DESC, cost_center DESC, governance_status DESC) = 1
) USING (agent_internal_id)
