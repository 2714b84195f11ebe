-- records: monthly_records
SELECT run_id, session_id, proba, y_hat FROM monthly_records JOIN record_scores USING (record_id)
