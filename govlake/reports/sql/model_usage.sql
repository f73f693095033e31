SELECT bit_count(grouping(model_provider, model_name, model_version))::INT AS grouping_level,
    model_provider, model_name, model_version, count(DISTINCT agent_internal_id) AS agent_count,
    count(DISTINCT agent_internal_id) FILTER (is_primary_model) AS primary_agent_count,
    count(DISTINCT agent_internal_id) / (SELECT count(DISTINCT agent_internal_id) FROM agent_ai_models) AS agent_share
FROM agent_ai_models WHERE agent_internal_id IS NOT NULL
GROUP BY model_provider, ROLLUP (model_name, model_version)
