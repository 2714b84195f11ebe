SELECT visit_datetime::DATE AS visit_day, traffic_group, count(*) AS n_sessions,
    sum(proba) AS expected_conversions,
    count(*) FILTER (target = 1) AS n_converted,
    count(*) FILTER (y_hat = 1) AS n_flagged,
    count(*) FILTER (target = 1 AND y_hat = 1) AS n_caught
FROM scored_sessions WHERE model_version = 'v4'
GROUP BY ALL
