SELECT agent_internal_id,
    CASE WHEN last_approved_ts IS NULL THEN 'NEVER_APPROVED' WHEN last_config_ts > last_approved_ts THEN 'RECONFIGURED'
        WHEN last_approved_ts < TIMESTAMPTZ '2025-03-02 00:00:00+00' THEN 'STALE' END AS reason,
    last_approved_ts, last_config_ts
FROM (
    SELECT agent_internal_id,
        (SELECT max(assessment_ts) FROM assessments
            WHERE agent_internal_id = a.agent_internal_id AND lower(trim(state_name, ' ')) = 'approved') AS last_approved_ts,
        (SELECT max(valid_from_ts) FROM agent_configurations WHERE agent_internal_id = a.agent_internal_id) AS last_config_ts
    FROM current_agents AS a)
WHERE reason IS NOT NULL
