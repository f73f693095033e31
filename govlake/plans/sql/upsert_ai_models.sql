WITH changes AS (
    SELECT *, item_key[1] AS ai_model_id FROM keyed_items JOIN registered_agents USING (source_system, agent_id)
    WHERE section = 'ai_models'
    QUALIFY row_number() OVER (
        PARTITION BY agent_internal_id, item_key ORDER BY ingested_at DESC, ingest_id DESC, item_no DESC) = 1
), applied AS (
    SELECT * FROM changes LEFT JOIN (
        SELECT agent_internal_id, ai_model_id, count(*) AS matches, min(created_ts) AS created, max(updated_ts) AS updated
        FROM agent_ai_models GROUP BY ALL) USING (agent_internal_id, ai_model_id)
    WHERE updated IS NULL OR ingested_at > updated
)
SELECT agent_internal_id, ai_model_id, agent_id, model_name, model_provider, model_version, model_type, is_primary_model,
    usage_role, owner, department_executive, description, created_ts, updated_ts, 'KEPT' AS action
FROM agent_ai_models ANTI JOIN applied USING (agent_internal_id, ai_model_id)
UNION ALL
SELECT agent_internal_id, ai_model_id, agent_id, item ->> 'model_name', item ->> 'model_provider',
    item ->> 'model_version', item ->> 'model_type',
    CASE (item -> 'is_primary_model')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END,
    item ->> 'usage_role', item ->> 'owner', item ->> 'department_executive', item ->> 'description',
    if(matches IS NULL, ingested_at, created), ingested_at, if(matches IS NULL, 'INSERTED', 'UPDATED')
FROM applied
