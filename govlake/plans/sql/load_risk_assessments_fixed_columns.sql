WITH observed AS (
    SELECT risk_assessment_id, ingested_at, struct_pack(
        source_system, agent_id, agent_internal_id, assessment_name, assessor_name, assessment_ts, blended_risk_score,
        blended_risk_class, aivss_score, aivss_class, regulatory_risk_score, regulatory_risk_class, state_name, summary
    ) AS fields
    FROM filled_revisions
    QUALIFY row_number() OVER (PARTITION BY risk_assessment_id, ingested_at ORDER BY ingest_id DESC) = 1
), starts AS (
    SELECT * FROM observed
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY risk_assessment_id ORDER BY ingested_at)
)
SELECT risk_assessment_id, ingested_at AS valid_from_ts, fields.*,
    lead(ingested_at) OVER versions AS valid_to_ts, lead(ingested_at) OVER versions IS NULL AS is_current
FROM starts WINDOW versions AS (PARTITION BY risk_assessment_id ORDER BY ingested_at)
