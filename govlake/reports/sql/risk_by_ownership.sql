SELECT bit_count(grouping(environment, cost_center, owner))::INT AS grouping_level, environment, cost_center, owner,
    count(*) AS agent_count, count(risk_score) AS scored_count, count(*) FILTER (risk_score >= 7) AS high_risk_count,
    sum(risk_score)::DOUBLE / count(risk_score) AS mean_score, max(risk_score) AS max_score
FROM current_agents JOIN agent_risk USING (agent_internal_id) LEFT JOIN (
    SELECT * FROM agent_identifications WHERE is_current
    QUALIFY row_number() OVER (
        PARTITION BY agent_internal_id ORDER BY created_ts DESC, environment DESC, cost_center DESC, owner DESC) = 1
) USING (agent_internal_id)
GROUP BY ROLLUP (environment, cost_center, owner) HAVING count(*) > 0
