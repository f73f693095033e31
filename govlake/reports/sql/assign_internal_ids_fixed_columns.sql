SELECT source_system, agent_id, agent_internal_id AS stored_internal_id, agent_internal_id IS NULL AS is_new
FROM (
    SELECT source_system, agent_id FROM agents
    UNION SELECT source_system, agent_id FROM assessment_feed
    UNION SELECT source_system, agent_id FROM governance_feed
    UNION SELECT source_system, agent_id FROM judged_cards)
LEFT JOIN registered_agents USING (source_system, agent_id)
WHERE trim(source_system, ' ') <> '' AND trim(agent_id, ' ') <> ''
