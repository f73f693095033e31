WITH scored AS (
    SELECT agent_internal_id, agents.source_system, agent_name, risk_score
    FROM agents JOIN agent_risk USING (agent_internal_id) WHERE is_current AND risk_score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY agent_internal_id ORDER BY valid_from_ts DESC, agents.source_system DESC, agent_name DESC) = 1
)
SELECT * FROM (
    SELECT 'overall' AS scope, *, (row_number() OVER (ORDER BY risk_score DESC, agent_internal_id))::INT AS risk_rank
    FROM scored
    UNION ALL
    SELECT 'source_system', *, (row_number() OVER (PARTITION BY source_system ORDER BY risk_score DESC, agent_internal_id))::INT
    FROM scored)
WHERE risk_rank <= 20
