WITH observed AS (
    SELECT unnest(categorical_features) AS feature, unnest(categories) AS category
    FROM pooled_visits JOIN text_rules ON basis = 'all' AND visit_datetime < '2021-11-01'
)
SELECT feature, category, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY feature) AS share
FROM observed WHERE category IS NOT NULL
GROUP BY feature, category
