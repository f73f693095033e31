WITH moments (side, instant) AS (
    VALUES (1, TIMESTAMPTZ '2025-02-01 00:00:00+00'), (2, TIMESTAMPTZ '2025-03-01 00:00:00+00')
), snapshots AS (
    SELECT side, agent_internal_id, [agent_name, autonomy_level, status, memory_type, reasoning_model] AS fields
    FROM (
        SELECT * FROM moments JOIN agents ON valid_from_ts <= instant AND (valid_to_ts IS NULL OR valid_to_ts > instant)
        WHERE agent_internal_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY side, agent_internal_id ORDER BY valid_from_ts DESC, agent_name DESC) = 1
    ) LEFT JOIN (
        SELECT * FROM moments JOIN agent_configurations
            ON valid_from_ts <= instant AND (valid_to_ts IS NULL OR valid_to_ts > instant)
        QUALIFY row_number() OVER (
            PARTITION BY side, agent_internal_id
            ORDER BY valid_from_ts DESC, autonomy_level DESC, memory_type DESC, reasoning_model DESC) = 1
    ) USING (side, agent_internal_id) LEFT JOIN (
        SELECT * FROM moments JOIN governance_events ON event_ts <= instant
        QUALIFY row_number() OVER (PARTITION BY side, agent_internal_id ORDER BY event_ts DESC, governance_event_id DESC) = 1
    ) USING (side, agent_internal_id)
), compared AS (
    SELECT agent_internal_id, first(fields) FILTER (side = 1) AS earlier, first(fields) FILTER (side = 2) AS later
    FROM snapshots GROUP BY ALL
)
SELECT agent_internal_id,
    CASE WHEN earlier IS NULL THEN 'ADDED' WHEN later IS NULL THEN 'REMOVED'
        WHEN earlier IS DISTINCT FROM later THEN 'CHANGED' ELSE 'UNCHANGED' END AS change_type,
    list_filter(
        ['agent_name', 'autonomy_level', 'latest_event_status', 'memory_type', 'reasoning_model'],
        lambda name, i: earlier IS NOT NULL AND later IS NOT NULL AND earlier[i] IS DISTINCT FROM later[i]) AS changed_fields
FROM compared
