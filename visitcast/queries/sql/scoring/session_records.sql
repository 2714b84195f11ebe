SELECT model_version, line_no AS record_id, numbers, categories
FROM pooled_visits JOIN model_releases ON basis = 'all'
