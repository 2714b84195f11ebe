-- records: request_variants
WITH scored AS (
    SELECT request_id, left_out, proba,
        proba >= CASE WHEN lower(replace(threshold_mode, '-', '_')) = 'hi_recall' THEN high_recall ELSE best_f1 END
            AS flagged
    FROM request_variants JOIN record_scores USING (record_id)
), changes AS (
    SELECT cut.left_out, cut.flagged != whole.flagged AS flipped,
        CASE WHEN abs(cut.proba - whole.proba) < 1e-12 THEN 0 ELSE abs(cut.proba - whole.proba) END AS change
    FROM scored cut JOIN scored whole ON whole.request_id = cut.request_id AND whole.left_out = -1
)
SELECT feature, count(change) AS n_requests, avg(change) AS mean_change, max(change) AS max_change,
    count(*) FILTER (flipped) AS n_flipped
FROM release_features LEFT JOIN changes ON left_out = feature_no
WHERE model_version = 'v4'
GROUP BY feature
