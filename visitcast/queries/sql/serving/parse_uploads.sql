SELECT upload_id, row_no, accepted,
    texts[1] AS visit_number, texts[2] AS visit_hour, texts[3] AS visit_dow, texts[4] AS is_weekend,
    texts[5] AS is_organic, texts[6] AS is_paid, texts[7] AS is_social, texts[8] AS is_email,
    texts[9] AS is_push, texts[10] AS is_sms, texts[11] AS is_perf, texts[12] AS events_in_session,
    texts[13] AS unique_event_types, texts[14] AS n_brands, texts[15] AS n_models, texts[16] AS any_car_detail,
    texts[17] AS is_big_city, texts[18] AS is_top_brand, texts[19] AS has_model, texts[20] AS is_returning_user,
    texts[21] AS utm_medium, texts[22] AS device_category, texts[23] AS geo_country, texts[24] AS geo_city,
    texts[25] AS traffic_group, texts[26] AS car_brand, texts[27] AS car_model, texts[28] AS brand_model
FROM upload_values
