SELECT count(*) AS n_rows, count(DISTINCT session_id) AS n_sessions,
    min(proba) AS proba_min, avg(proba) AS proba_mean, max(proba) AS proba_max,
    count(*) FILTER (y_hat = 0) AS n_class_0, count(*) FILTER (y_hat = 1) AS n_class_1
FROM score_feature_table
