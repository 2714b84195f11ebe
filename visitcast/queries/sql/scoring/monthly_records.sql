SELECT 'v4' AS model_version, line_no AS record_id, numbers, categories, basis AS run_id, session_id
FROM pooled_visits
WHERE basis = coalesce(strftime(visit_datetime, '%Y-%m'), 'undated')
