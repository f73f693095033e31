SELECT identifier, agent_count::INT AS no_of_associated_agents, scored::INT AS scored_agents,
    exposure AS agent_risk_exposure_are,
    (SELECT band FROM risk_bands WHERE exposure >= band_from AND exposure < band_until) AS agent_risk_tier_art,
    ((sign(cents) * ((2 * abs(cents) + scored) // (2 * scored)))::BIGINT * 0.01)::DECIMAL(10, 2) AS blended_risk_score
FROM (
    SELECT identifier, count(agent_internal_id) AS agent_count, count(risk_score) AS scored, max(risk_score) AS exposure,
        sum(risk_score * 100)::BIGINT AS cents
    FROM (SELECT DISTINCT identifier, agent_internal_id FROM agent_ai_use_cases WHERE identifier IS NOT NULL)
    LEFT JOIN agent_risk USING (agent_internal_id) GROUP BY identifier)
