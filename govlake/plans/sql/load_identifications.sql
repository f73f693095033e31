WITH observed AS (
    SELECT source_system, agent_id, ingested_at, struct_pack(
        goal_orientation := part ->> 'goal_orientation',
        role := part ->> 'role',
        instruction := part ->> 'instruction',
        owner := part ->> 'owner',
        environment := part ->> 'environment',
        tags := CASE WHEN json_type(part, '$.tags') = 'ARRAY' THEN json_extract_string(part, '$.tags[*]') END,
        governance_status := part ->> 'governance_status',
        reviewer := part ->> 'reviewer',
        cost_center := part ->> 'cost_center') AS fields
    FROM (SELECT *, card -> 'identification' AS part FROM card_per_instant)
), runs AS (
    SELECT source_system, agent_id, fields, min(ingested_at) AS created_ts, max(ingested_at) AS updated_ts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source_system, agent_id ORDER BY ingested_at)
            - row_number() OVER (PARTITION BY source_system, agent_id, fields ORDER BY ingested_at) AS run
        FROM observed)
    GROUP BY source_system, agent_id, fields, run
)
SELECT source_system, agent_id, created_ts, fields.*,
    created_ts = max(created_ts) OVER (PARTITION BY source_system, agent_id) AS is_current, updated_ts
FROM runs
