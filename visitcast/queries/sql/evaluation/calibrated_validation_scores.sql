-- Every valid score under every release's curves.
WITH limited AS (
    SELECT validation_scores.*, model_version,
        CASE WHEN member_name IN ('xgb', 'lgb') THEN least(greatest(raw_score, 1e-9), 1 - 1e-9) ELSE raw_score END AS x
    FROM validation_scores JOIN model_releases ON raw_score BETWEEN 0 AND 1 AND NOT isnan(raw_score)
)
SELECT l.*, coalesce(height + rise * (x - low) / (high - low), x) AS calibrated
FROM limited l
LEFT JOIN curve_segments c
    ON c.model_version = l.model_version AND c.member_name = l.member_name AND x >= low AND x < high
