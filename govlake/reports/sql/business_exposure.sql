WITH links AS (
    SELECT 'application' AS asset_kind, business_application_id AS asset_id, application_name AS name, updated_ts,
        agent_internal_id AS linked
    FROM agent_business_applications
    UNION ALL
    SELECT 'process', business_process_id, process_name, updated_ts, agent_internal_id FROM agent_business_processes
)
SELECT asset_kind, asset_id, first(name ORDER BY updated_ts DESC, name DESC) AS asset_name,
    count(DISTINCT agent_internal_id) AS agent_count,
    count(DISTINCT agent_internal_id) FILTER (risk_class = 'LOW') AS low_count,
    count(DISTINCT agent_internal_id) FILTER (risk_class = 'MEDIUM') AS medium_count,
    count(DISTINCT agent_internal_id) FILTER (risk_class = 'HIGH') AS high_count,
    count(DISTINCT agent_internal_id) FILTER (risk_class = 'CRITICAL') AS critical_count,
    agent_count - low_count - medium_count - high_count - critical_count AS unrated_count
FROM links LEFT JOIN (current_agents LEFT JOIN agent_risk USING (agent_internal_id)) ON agent_internal_id = linked
WHERE asset_id IS NOT NULL GROUP BY asset_kind, asset_id
