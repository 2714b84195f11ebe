-- records: upload_records
WITH vectors AS (SELECT record_id, list(encoded ORDER BY feature_no) AS x FROM encoded_values GROUP BY ALL)
SELECT upload_id, row_no,
    x[1] AS visit_number, x[2] AS visit_hour, x[3] AS visit_dow, x[4] AS is_weekend, x[5] AS is_organic,
    x[6] AS is_paid, x[7] AS is_social, x[8] AS is_email, x[9] AS is_push, x[10] AS is_sms, x[11] AS is_perf,
    x[12] AS events_in_session, x[13] AS unique_event_types, x[14] AS n_brands, x[15] AS n_models,
    x[16] AS any_car_detail, x[17] AS is_big_city, x[18] AS is_top_brand, x[19] AS has_model,
    x[20] AS is_returning_user, x[21] AS utm_medium, x[22] AS device_category, x[23] AS geo_country,
    x[24] AS geo_city, x[25] AS traffic_group, x[26] AS car_brand, x[27] AS car_model, x[28] AS brand_model
FROM upload_records JOIN vectors USING (record_id)
