SELECT upload_values.*, 'v4' AS model_version, row_number() OVER (ORDER BY upload_id, row_no) AS record_id,
    [CASE WHEN regexp_full_match(t, feature_number) THEN trim(t)::DOUBLE END FOR t IN texts[1:20]] AS numbers,
    texts[21:28] AS categories
FROM upload_values JOIN text_rules ON accepted
