SELECT 'v4' AS model_version, request_id AS record_id, received_at, threshold_mode,
    [CASE
        WHEN json_type(v) = 'BOOLEAN' THEN v::BOOLEAN::DOUBLE
        WHEN regexp_full_match(json_extract_string(v, '$'), feature_number)
            THEN trim(json_extract_string(v, '$'))::DOUBLE
     END FOR v IN [json_extract(features, name) FOR name IN numeric_features]] AS numbers,
    [CASE WHEN json_type(v) = 'VARCHAR' THEN json_extract_string(v, '$') END
     FOR v IN [json_extract(features, name) FOR name IN categorical_features]] AS categories
FROM request_bodies JOIN text_rules ON accepted
