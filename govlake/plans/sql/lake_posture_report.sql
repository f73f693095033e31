WITH counts AS (
    SELECT ingest_id,
        count(DISTINCT item_key[1]) FILTER (section = 'guardrails') AS guardrail_count,
        count(DISTINCT item_key[1]) FILTER (section = 'regulations') AS regulation_count,
        count(DISTINCT item_key[1]) FILTER (section = 'llm_models') AS llm_model_count,
        count(*) FILTER (section = 'controls') AS control_count,
        count(*) FILTER (section = 'memories') AS memory_count,
        count(*) FILTER (section = 'physical_ai') AS device_count,
        count(*) FILTER (section = 'prompt_templates') AS prompt_count,
        count(*) FILTER (section = 'mcp_servers') AS server_count,
        count(*) FILTER (section = 'knowledge_sources') AS knowledge_count,
        count(*) FILTER (section = 'knowledge_sources' AND (item -> 'is_sensitive')::VARCHAR = 'true')
            AS sensitive_knowledge_count
    FROM newest_cards LEFT JOIN newest_items USING (ingest_id) GROUP BY ingest_id
), resources AS (
    SELECT ingest_id, count(*) AS resource_count
    FROM newest_items JOIN newest_resources ON section = 'mcp_servers' AND mcp_server_id = item_key[1]
    GROUP BY ingest_id
)
SELECT source_system, agent_id, counts.* EXCLUDE (ingest_id), coalesce(resource_count, 0) AS resource_count
FROM newest_cards JOIN counts USING (ingest_id) LEFT JOIN resources USING (ingest_id)
