WITH observed AS (
    SELECT 'agents' AS table_name, source_system, agent_id, ingested_at, to_json(header)::VARCHAR AS content FROM card_headers
    UNION ALL
    SELECT 'agent_configurations', source_system, agent_id, ingested_at, to_json([
        part ->> 'access_scope', part ->> 'memory_type', part ->> 'data_freshness_policy', part ->> 'autonomy_level',
        part ->> 'reasoning_model', part ->> 'execution_mode',
        CASE WHEN json_type(part, '$.human_in_the_loop_flag') = 'BOOLEAN' THEN part ->> 'human_in_the_loop_flag' END])
    FROM (SELECT *, card -> 'configuration' AS part FROM card_per_instant)
    UNION ALL
    SELECT 'agent_identifications', source_system, agent_id, ingested_at, to_json([
        part ->> 'goal_orientation', part ->> 'role', part ->> 'instruction', part ->> 'owner', part ->> 'environment',
        part ->> 'governance_status', part ->> 'reviewer', part ->> 'cost_center',
        CASE WHEN json_type(part, '$.tags') = 'ARRAY' THEN part ->> 'tags' END])
    FROM (SELECT *, card -> 'identification' AS part FROM card_per_instant)
), stored_rows AS (
    SELECT table_name, [source_system, agent_id] AS agent FROM observed
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY table_name, source_system, agent_id ORDER BY ingested_at)
    UNION ALL
    SELECT 'agent_' || replace(section, 'regulations', 'regulations_or_frameworks'), [source_system, agent_id]
    FROM newest_items
), card_fed AS (
    SELECT unnest([
        'agents', 'agent_ai_models', 'agent_ai_use_cases', 'agent_business_applications', 'agent_business_processes',
        'agent_configurations', 'agent_controls', 'agent_data_sources', 'agent_guardrails', 'agent_identifications',
        'agent_knowledge_sources', 'agent_llm_models', 'agent_mcp_servers', 'agent_memories', 'agent_physical_ai',
        'agent_prompt_templates', 'agent_regulations_or_frameworks', 'agent_tools']) AS table_name
)
SELECT table_name, count(agent) AS row_count, count(DISTINCT agent) AS agent_count
FROM card_fed LEFT JOIN stored_rows USING (table_name) GROUP BY table_name
UNION ALL
SELECT 'agent_resource', count(*), NULL FROM newest_resources
