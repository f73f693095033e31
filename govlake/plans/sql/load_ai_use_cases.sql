SELECT source_system, agent_id,
    item ->> 'identifier' AS identifier,
    item ->> 'name' AS name,
    item ->> 'description' AS description,
    item ->> 'proposed_by' AS proposed_by,
    item ->> 'owner' AS owner,
    item ->> 'function' AS function,
    item ->> 'problem_statement' AS problem_statement,
    item ->> 'expected_benefits' AS expected_benefits,
    item ->> 'priority' AS priority,
    item ->> 'status' AS status,
    item ->> 'solution_approach' AS solution_approach,
    coalesce(item ->> 'inherent_risk_classification',
        (SELECT band FROM risk_bands WHERE inherent >= band_from AND inherent < band_until)) AS inherent_risk_classification,
    coalesce(item ->> 'residual_risk_classification',
        (SELECT band FROM risk_bands WHERE residual >= band_from AND residual < band_until)) AS residual_risk_classification,
    inherent AS inherent_risk_classification_score,
    residual AS residual_risk_classification_score,
    (count(*) OVER (PARTITION BY item_key))::INT AS no_of_associated_agents,
    created_ts, updated_ts
FROM (
    SELECT *,
        try_cast((item -> 'inherent_risk_classification_score')::VARCHAR || '' AS DECIMAL(10, 2)) AS inherent,
        try_cast((item -> 'residual_risk_classification_score')::VARCHAR || '' AS DECIMAL(10, 2)) AS residual
    FROM newest_items WHERE section = 'ai_use_cases')
