WITH use_cases AS (
    SELECT *, inherent_risk_classification_score AS inherent, residual_risk_classification_score AS residual
    FROM agent_ai_use_cases WHERE identifier IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY identifier ORDER BY updated_ts DESC, agent_internal_id DESC, inherent DESC, residual DESC,
            inherent_risk_classification DESC, residual_risk_classification DESC) = 1
), classified AS (
    SELECT inherent - residual AS reduction,
        coalesce(inherent_risk_classification,
            (SELECT band FROM risk_bands WHERE inherent >= band_from AND inherent < band_until)) AS inherent_class,
        coalesce(residual_risk_classification,
            (SELECT band FROM risk_bands WHERE residual >= band_from AND residual < band_until)) AS residual_class
    FROM use_cases
)
SELECT grouping(inherent_class, residual_class)::INT AS grouping_level, inherent_class, residual_class,
    count(*) AS use_case_count, count(reduction) AS scored_count, sum(reduction)::DOUBLE / count(reduction) AS mean_score_drop
FROM classified GROUP BY CUBE (inherent_class, residual_class) HAVING count(*) > 0
