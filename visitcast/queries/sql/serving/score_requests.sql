-- records: request_records
WITH answered AS (
    SELECT *,
        CASE WHEN lower(replace(threshold_mode, '-', '_')) = 'hi_recall' THEN high_recall ELSE best_f1 END
            AS threshold_used
    FROM request_bodies LEFT JOIN record_scores ON record_id = request_id
)
SELECT request_id, CASE WHEN accepted THEN 'ok' ELSE 'rejected' END AS status, proba,
    (proba >= threshold_used)::INTEGER AS y_hat, threshold_used,
    CASE WHEN accepted THEN threshold_mode END AS threshold_mode
FROM answered
