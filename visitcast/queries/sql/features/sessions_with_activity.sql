SELECT session_id, visit_date, visit_number,
    coalesce(target, 0) AS target,
    coalesce(events_in_session, 0) AS events_in_session,
    coalesce(unique_event_types, 0) AS unique_event_types,
    car_brand, car_model, n_brands, n_models, any_car_detail
FROM dedup_sessions
LEFT JOIN session_behaviour USING (session_id)
LEFT JOIN session_car_interest USING (session_id)
