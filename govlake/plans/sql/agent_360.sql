WITH agent AS (
    SELECT * FROM agents WHERE is_current AND agent_internal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY agent_internal_id ORDER BY valid_from_ts DESC, agent_id DESC, agent_name DESC, agent_description DESC) = 1
), setup AS (
    SELECT * FROM agent_configurations WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY agent_internal_id
        ORDER BY valid_from_ts DESC, autonomy_level DESC, memory_type DESC, reasoning_model DESC) = 1
), last_event AS (
    SELECT * FROM governance_events
    QUALIFY row_number() OVER (PARTITION BY agent_internal_id ORDER BY event_ts DESC, governance_event_id DESC) = 1
)
SELECT a.agent_id, agent_name, agent_description, autonomy_level, memory_type, reasoning_model,
    (SELECT count(DISTINCT tool_id) FROM agent_tools WHERE agent_internal_id = a.agent_internal_id) AS tool_count,
    (SELECT count(DISTINCT relationship_id) FROM agent_data_sources
        WHERE agent_internal_id = a.agent_internal_id) AS data_source_count,
    (SELECT count(DISTINCT business_application_id) FROM agent_business_applications
        WHERE agent_internal_id = a.agent_internal_id) AS business_application_count,
    (SELECT count(DISTINCT business_process_id) FROM agent_business_processes
        WHERE agent_internal_id = a.agent_internal_id) AS business_process_count,
    (SELECT count(DISTINCT ai_model_id) FROM agent_ai_models WHERE agent_internal_id = a.agent_internal_id) AS ai_model_count,
    model_name AS primary_ai_model_name, model_provider AS primary_ai_model_provider,
    contains_pii IS TRUE AS contains_pii, contains_phi IS TRUE AS contains_phi, contains_pci IS TRUE AS contains_pci,
    risk_score AS latest_risk_score, risk_class AS latest_risk_class, status AS latest_event_status,
    TIMESTAMPTZ '2025-04-01 00:00:00+00' AS snapshot_ts, a.agent_internal_id, summary
FROM agent AS a
LEFT JOIN setup USING (agent_internal_id)
LEFT JOIN primary_models USING (agent_internal_id)
LEFT JOIN agent_sensitivity USING (agent_internal_id)
LEFT JOIN agent_risk USING (agent_internal_id)
LEFT JOIN last_event USING (agent_internal_id)
