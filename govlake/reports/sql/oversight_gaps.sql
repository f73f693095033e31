SELECT r.agent_internal_id, risk_score,
    (SELECT count(DISTINCT business_application_id) FROM agent_business_applications
        WHERE agent_internal_id = r.agent_internal_id AND lower(trim(criticality, ' ')) = 'critical'
    ) AS critical_application_count,
    (SELECT count(DISTINCT business_process_id) FROM agent_business_processes
        WHERE agent_internal_id = r.agent_internal_id AND lower(trim(criticality, ' ')) = 'critical'
    ) AS critical_process_count
FROM agent_risk AS r
SEMI JOIN current_agents USING (agent_internal_id)
SEMI JOIN (SELECT * FROM agent_identifications WHERE is_current AND lower(trim(environment, ' ')) = 'prod')
    USING (agent_internal_id)
ANTI JOIN (SELECT * FROM agent_configurations WHERE is_current AND human_in_the_loop_flag) USING (agent_internal_id)
WHERE risk_score >= 7
