WITH midnights AS (
    SELECT TIMESTAMPTZ '2025-02-01 00:00:00+00' + to_hours(24 * range) AS snapshot_ts FROM range(28)
), known AS (
    SELECT * FROM midnights JOIN filled_revisions ON ingested_at <= snapshot_ts
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, risk_assessment_id ORDER BY ingested_at DESC, ingest_id DESC) = 1
), holding AS (
    SELECT * FROM midnights JOIN agents ON valid_from_ts <= snapshot_ts AND (valid_to_ts IS NULL OR valid_to_ts > snapshot_ts)
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, agent_internal_id ORDER BY valid_from_ts DESC, agent_name DESC) = 1
)
SELECT snapshot_ts, agent_internal_id, agent_name, risk_assessment_id, assessment_ts, state_name,
    blended_risk_score AS risk_score
FROM holding JOIN known USING (snapshot_ts, agent_internal_id)
QUALIFY row_number() OVER (
    PARTITION BY snapshot_ts, agent_internal_id ORDER BY assessment_ts DESC, risk_assessment_id DESC) = 1
