SELECT governance_event_id, agent_internal_id, event_ts, contains_pii, contains_phi, contains_pci, owner, environment
FROM governance_events JOIN agent_sensitivity USING (agent_internal_id) LEFT JOIN (
    SELECT * FROM agent_identifications WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY agent_internal_id ORDER BY created_ts DESC, owner DESC, environment DESC) = 1
) USING (agent_internal_id)
WHERE lower(trim(event_type, ' ')) = 'incident' AND lower(trim(status, ' ')) = 'open'
    AND (contains_pii OR contains_phi OR contains_pci)
