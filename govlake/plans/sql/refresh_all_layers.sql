WITH assets AS (
    SELECT source_system, agent_id,
        count(*) FILTER (section = 'tools') AS tools,
        count(*) FILTER (section = 'data_sources') AS data_sources,
        count(*) FILTER (section = 'business_applications') AS applications,
        count(*) FILTER (section = 'business_processes') AS processes,
        count(*) FILTER (section = 'ai_models') AS models,
        first(item ->> 'model_name' ORDER BY item_key DESC)
            FILTER (section = 'ai_models' AND (item -> 'is_primary_model')::VARCHAR = 'true') AS primary_model,
        bool_or(section = 'data_sources' AND (item -> 'contains_pii')::VARCHAR = 'true') AS pii
    FROM newest_items GROUP BY ALL
), assessment AS (
    SELECT * FROM assessments
    QUALIFY row_number() OVER (PARTITION BY source_system, agent_id ORDER BY assessment_ts DESC, risk_assessment_id DESC) = 1
), last_event AS (
    SELECT * FROM governance_events
    QUALIFY row_number() OVER (PARTITION BY source_system, agent_id ORDER BY event_ts DESC, governance_event_id DESC) = 1
)
SELECT source_system, agent_id, card ->> 'agent_name' AS agent_name,
    card ->> '$.configuration.autonomy_level' AS autonomy_level,
    coalesce(tools, 0) AS tool_count, coalesce(data_sources, 0) AS data_source_count,
    coalesce(applications, 0) AS business_application_count, coalesce(processes, 0) AS business_process_count,
    coalesce(models, 0) AS ai_model_count, primary_model AS primary_ai_model_name, pii IS TRUE AS contains_pii,
    risk_score AS latest_risk_score, status AS latest_event_status, risk_assessment_id IS NOT NULL AS on_dashboard,
    TIMESTAMPTZ '2025-04-01 00:00:00+00' AS snapshot_ts
FROM newest_cards
LEFT JOIN assets USING (source_system, agent_id)
LEFT JOIN assessment USING (source_system, agent_id)
LEFT JOIN last_event USING (source_system, agent_id)
