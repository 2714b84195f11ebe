-- All that is known about each kept session by itself, with its places and cars as they enter pooling.
SELECT s.session_id, s.line_no, s.loaded_at, s.device_category,
    t.* EXCLUDE (line_no, session_id),
    c.* EXCLUDE (line_no),
    a.* EXCLUDE (session_id, visit_date, car_brand, car_model),
    s.geo_country AS country,
    CASE WHEN s.geo_city = '(not set)' THEN 'other_city' ELSE s.geo_city END AS city,
    CASE WHEN NOT regexp_matches(a.car_brand, '[0-9]') THEN a.car_brand END AS brand,
    CASE WHEN NOT regexp_matches(a.car_model, '[0-9]') THEN a.car_model END AS model
FROM dedup_sessions s
JOIN session_time_features t USING (line_no)
JOIN traffic_features c USING (line_no)
JOIN sessions_with_activity a ON a.session_id IS NOT DISTINCT FROM s.session_id
