SELECT agent_internal_id, risk_score AS known_score FROM current_agents LEFT JOIN agent_risk USING (agent_internal_id)
