WITH stages AS (
    SELECT member_name, converted, unnest(['raw', 'calibrated']) AS stage, unnest([raw_score, calibrated]) AS p
    FROM calibrated_validation_scores WHERE model_version = 'v4' AND converted IN (0, 1)
)
SELECT member_name, stage, least(floor(10 * p), 9)::INTEGER AS band, count(*) AS n_rows,
    avg(p) AS mean_proba, avg(converted) AS conversion_rate, avg((p - converted) ** 2) AS brier
FROM stages
GROUP BY ALL
