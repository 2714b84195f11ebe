SELECT upload_id,
    CASE WHEN names IS NULL THEN 'error' ELSE 'ok' END AS status,
    model_version,
    (SELECT list(member_name ORDER BY list_position(['cat', 'xgb', 'lgb'], member_name))
     FROM active_members WHERE model_version = 'v4') AS active_models,
    coalesce(nullif(h.threshold_mode, ''), 'bestF1') AS threshold_mode,
    CASE WHEN lower(replace(h.threshold_mode, '-', '_')) = 'hi_recall' THEN high_recall ELSE best_f1 END
        AS threshold_used,
    coalesce(n_scored, 0) AS n_rows, proba_min, proba_mean, proba_max
FROM upload_headers h
JOIN release_thresholds ON model_version = 'v4'
LEFT JOIN (
    SELECT upload_id, count(*) AS n_scored, min(proba) AS proba_min, avg(proba) AS proba_mean, max(proba) AS proba_max
    FROM score_uploads GROUP BY upload_id
) USING (upload_id)
