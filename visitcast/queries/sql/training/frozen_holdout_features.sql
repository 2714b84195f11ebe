WITH caps AS (
    SELECT quantile_cont(visit_number, 0.99) AS visit_cap, quantile_cont(events_in_session, 0.99) AS event_cap,
        quantile_cont(unique_event_types, 0.99) AS type_cap
    FROM visits WHERE visit_datetime < '2021-11-01'
)
SELECT session_id, geo_country, geo_city, is_big_city, car_brand, car_model, brand_model, is_top_brand, has_model,
    CASE WHEN visit_number IS NOT NULL THEN least(visit_number, visit_cap) END AS visit_number_clip,
    least(events_in_session, event_cap) AS events_in_session_clip,
    least(unique_event_types, type_cap) AS unique_event_types_clip
FROM pooled_visits JOIN caps ON basis = 'train'
WHERE visit_datetime::DATE BETWEEN '2021-11-01' AND '2021-12-31'
