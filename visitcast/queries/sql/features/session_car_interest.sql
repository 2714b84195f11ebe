WITH counted AS (
    SELECT *,
        count(car_brand) OVER (PARTITION BY session_id, car_brand) AS brand_hits,
        count(car_model) OVER (PARTITION BY session_id, car_model) AS model_hits
    FROM hit_cars
)
SELECT session_id,
    first(car_brand ORDER BY brand_hits DESC, car_brand) AS car_brand,
    first(car_model ORDER BY model_hits DESC, car_model) AS car_model,
    count(DISTINCT car_brand) AS n_brands,
    count(DISTINCT car_model) AS n_models,
    (count(car_model) > 0)::INTEGER AS any_car_detail
FROM counted
GROUP BY session_id
