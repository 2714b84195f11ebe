SELECT v.session_id, visit_number, utm_medium, device_category, geo_country, geo_city, visit_datetime,
    visit_hour, visit_dow, is_weekend, target, events_in_session, unique_event_types, car_brand, car_model,
    n_brands, n_models, any_car_detail, is_organic, is_paid, traffic_group, is_social, is_email, is_push,
    is_sms, is_perf, is_big_city, brand_model, is_top_brand, has_model, utm_medium_norm,
    c.* EXCLUDE (session_id), hour_sin, hour_cos, dow_sin, dow_cos
FROM pooled_visits v JOIN clip_session_counts c ON c.session_id IS NOT DISTINCT FROM v.session_id
WHERE basis = 'all'
