WITH banded AS (
    SELECT strftime(visit_datetime, '%Y-%m') AS visit_month, visit_datetime < '2021-11-01' AS in_training, proba,
        len([edge FOR edge IN [0.005, 0.01, 0.02, 0.04, 0.08, 0.16, 0.32] IF proba >= edge]) AS own_band,
        unnest(range(8)) AS band
    FROM scored_sessions WHERE model_version = 'v4' AND visit_datetime IS NOT NULL
), monthly AS (
    SELECT visit_month, band, count(*) AS n_sessions, avg(proba) AS mean,
        (count(*) FILTER (band = own_band) + 0.5) / (count(*) + 4) AS p
    FROM banded GROUP BY ALL
), baseline AS (
    SELECT band, (count(*) FILTER (band = own_band) + 0.5) / (count(*) + 4) AS q
    FROM banded WHERE in_training GROUP BY ALL
)
SELECT visit_month, n_sessions, avg(mean) AS mean_proba, sum((p - q) * ln(p / q)) AS stability_index
FROM monthly LEFT JOIN baseline USING (band)
GROUP BY ALL
