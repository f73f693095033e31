SELECT a.agent_id, a.agent_internal_id, agent_name, assessment_ts, blended_risk_score, blended_risk_class, aivss_score,
    aivss_class, regulatory_risk_score, regulatory_risk_class, state_name, model_name AS primary_ai_model_name,
    (SELECT count(DISTINCT business_application_id) FROM agent_business_applications
        WHERE agent_internal_id = a.agent_internal_id) AS business_application_count,
    (SELECT count(DISTINCT business_process_id) FROM agent_business_processes
        WHERE agent_internal_id = a.agent_internal_id) AS business_process_count,
    TIMESTAMPTZ '2025-04-01 00:00:00+00' AS snapshot_ts
FROM (
    SELECT * FROM agents WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY agent_internal_id ORDER BY valid_from_ts DESC, agent_id DESC, agent_name DESC) = 1
) AS a
JOIN agent_risk USING (agent_internal_id)
LEFT JOIN primary_models USING (agent_internal_id)
