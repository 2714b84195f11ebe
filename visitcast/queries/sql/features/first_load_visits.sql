-- The places and cars of each session as they stood before December 2021.
WITH counted AS (
    SELECT *,
        count(car_brand) OVER (PARTITION BY session_id, car_brand) AS brand_hits,
        count(car_model) OVER (PARTITION BY session_id, car_model) AS model_hits
    FROM hit_cars WHERE loaded_at < '2021-12-01'
), cars AS (
    SELECT session_id,
        first(car_brand ORDER BY brand_hits DESC, car_brand) AS car_brand,
        first(car_model ORDER BY model_hits DESC, car_model) AS car_model
    FROM counted GROUP BY session_id
)
SELECT session_id, line_no,
    geo_country AS country,
    CASE WHEN geo_city = '(not set)' THEN 'other_city' ELSE geo_city END AS city,
    CASE WHEN NOT regexp_matches(car_brand, '[0-9]') THEN car_brand END AS brand,
    CASE WHEN NOT regexp_matches(car_model, '[0-9]') THEN car_model END AS model
FROM web_sessions LEFT JOIN cars USING (session_id)
WHERE loaded_at < '2021-12-01'
QUALIFY line_no = max(line_no) OVER (PARTITION BY session_id)
