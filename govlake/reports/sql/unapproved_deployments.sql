SELECT * FROM (
    SELECT d.governance_event_id, d.agent_internal_id, d.event_ts, d.actor_name,
        r.governance_event_id AS review_event_id, r.event_ts AS review_ts, r.status AS review_status
    FROM (SELECT * FROM governance_events WHERE lower(trim(event_type, ' ')) = 'deployment') AS d
    LEFT JOIN (SELECT * FROM governance_events WHERE lower(trim(event_type, ' ')) = 'review_completed') AS r
        ON r.agent_internal_id = d.agent_internal_id AND r.event_ts <= d.event_ts
    WHERE d.agent_internal_id IS NOT NULL AND d.event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.governance_event_id ORDER BY r.event_ts DESC, r.governance_event_id DESC) = 1)
WHERE lower(trim(review_status, ' ')) IS DISTINCT FROM 'approved'
