SELECT agent_internal_id, risk_assessment_id, assessment_ts, state_name, risk_score, risk_class FROM agent_risk
