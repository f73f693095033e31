SELECT source_system, date_trunc('month', assessment_ts AT TIME ZONE 'UTC')::DATE AS assessment_month, score_name,
    count(*) AS score_count, min(score) AS min_score, max(score) AS max_score
FROM (
    SELECT * FROM assessment_feed
    QUALIFY row_number() OVER (PARTITION BY risk_assessment_id ORDER BY ingested_at DESC, ingest_id DESC) = 1
) UNPIVOT (score FOR score_name IN (blended_risk_score, aivss_score, regulatory_risk_score))
GROUP BY ALL
