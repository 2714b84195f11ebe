WITH observed AS (
    SELECT strftime(visit_datetime, '%Y-%m') AS visit_month, feature, median, lo, hi, numbers[feature_no + 1] AS x
    FROM pooled_visits JOIN release_features ON model_version = 'v4' AND feature_no < 20
    WHERE basis = 'all' AND visit_datetime IS NOT NULL
)
SELECT visit_month, feature, count(*) AS n_rows, count(*) - count(x) AS n_imputed,
    count(*) FILTER (x < lo) AS n_below, count(*) FILTER (x > hi) AS n_above,
    avg(x) AS mean_raw, avg(least(greatest(coalesce(x, median), lo), hi)) AS mean_encoded
FROM observed
GROUP BY ALL
