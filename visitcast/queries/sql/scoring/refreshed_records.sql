SELECT 'v4' AS model_version, line_no AS record_id, numbers, categories
FROM pooled_visits WHERE basis = 'first_load'
