SELECT risk_assessment_id, agent_internal_id, assessment_ts, row_number() OVER trend AS sequence_no, risk_score, risk_class,
    (risk_score - lag(risk_score) OVER trend)::DECIMAL(12, 2) AS score_change,
    risk_class <> lag(risk_class) OVER trend AS class_changed,
    (sum(risk_score) OVER recent)::DOUBLE / count(risk_score) OVER recent AS moving_mean
FROM assessments WHERE agent_internal_id IS NOT NULL
WINDOW trend AS (PARTITION BY agent_internal_id ORDER BY assessment_ts NULLS FIRST, risk_assessment_id),
    recent AS (trend ROWS 2 PRECEDING)
