-- records: refreshed_records
SELECT v.session_id, proba, y_hat,
    CASE
        WHEN f.line_no IS NULL THEN 'inserted'
        WHEN v.loaded_at >= '2021-12-01'
            OR v.session_id IN (SELECT session_id FROM web_hits WHERE loaded_at >= '2021-12-01') THEN 'updated'
        ELSE 'untouched'
    END AS outcome
FROM visits v
JOIN record_scores ON record_id = v.line_no
LEFT JOIN first_load_visits f ON f.session_id IS NOT DISTINCT FROM v.session_id
