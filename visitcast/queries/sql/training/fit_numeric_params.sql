WITH features AS (SELECT unnest(numeric_features) AS feature, unnest(range(1, 21)) AS place FROM text_rules)
SELECT feature, count(numbers[place]) AS n_values,
    coalesce(quantile_cont(numbers[place], 0.5), 0) AS median,
    CASE WHEN feature NOT IN ('visit_hour', 'visit_dow') THEN quantile_cont(numbers[place], 0.01) END AS lo,
    CASE WHEN feature NOT IN ('visit_hour', 'visit_dow') THEN quantile_cont(numbers[place], 0.99) END AS hi
FROM features LEFT JOIN pooled_visits ON basis = 'all' AND visit_datetime < '2021-11-01'
GROUP BY feature
