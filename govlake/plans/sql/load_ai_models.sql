SELECT source_system, agent_id,
    item ->> 'ai_model_id' AS ai_model_id,
    item ->> 'model_name' AS model_name,
    item ->> 'model_provider' AS model_provider,
    item ->> 'model_version' AS model_version,
    item ->> 'model_type' AS model_type,
    CASE (item -> 'is_primary_model')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS is_primary_model,
    item ->> 'usage_role' AS usage_role,
    item ->> 'owner' AS owner,
    item ->> 'department_executive' AS department_executive,
    item ->> 'description' AS description,
    created_ts, updated_ts
FROM newest_items WHERE section = 'ai_models'
