SELECT governance_event_id, agent_id, event_type, event_ts, actor_name, status, notes, ingested_at AS created_ts,
    agent_internal_id
FROM governance_events
