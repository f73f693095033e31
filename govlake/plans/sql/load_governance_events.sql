SELECT governance_event_id, e.agent_id, event_type, event_ts, actor_name, status, notes, ingested_at AS created_ts,
    coalesce(e.agent_internal_id, r.agent_internal_id) AS agent_internal_id
FROM governance_events AS e LEFT JOIN registered_agents AS r USING (source_system, agent_id)
