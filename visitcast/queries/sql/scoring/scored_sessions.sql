-- Every session under every release.
-- records: session_records
SELECT pooled_visits.*, model_version, proba, y_hat
FROM pooled_visits JOIN record_scores ON record_id = line_no
WHERE basis = 'all'
