-- records: upload_records
SELECT upload_id, row_no, line_text, proba,
    (proba >= CASE WHEN lower(replace(threshold_mode, '-', '_')) = 'hi_recall' THEN high_recall ELSE best_f1 END)
        ::INTEGER AS y_hat
FROM upload_records JOIN record_scores USING (record_id)
