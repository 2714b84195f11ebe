-- Each session's model inputs under each basis of kept values.
WITH each_basis AS (
    SELECT *, unnest(
        ['all', 'train', 'first_load', 'live_release', coalesce(strftime(visit_datetime, '%Y-%m'), 'undated')]
    ) AS basis
    FROM visits
)
SELECT each_basis.*,
    CASE WHEN list_contains(countries, country) THEN country ELSE 'other_country' END AS geo_country,
    CASE WHEN list_contains(cities, city) THEN city ELSE 'other_city' END AS geo_city,
    (geo_city IN ('Moscow', 'Saint Petersburg', 'Novosibirsk', 'Yekaterinburg', 'Kazan'))::INTEGER AS is_big_city,
    coalesce(list_contains(brands, brand), false)::INTEGER AS is_top_brand,
    coalesce(list_contains(models, model), false)::INTEGER AS has_model,
    CASE WHEN is_top_brand = 1 THEN brand ELSE 'other_brand' END AS car_brand,
    CASE WHEN has_model = 1 THEN model ELSE 'other_model' END AS car_model,
    car_brand || '_' || car_model AS brand_model,
    [visit_number, visit_hour, visit_dow, is_weekend, is_organic, is_paid, is_social, is_email, is_push, is_sms,
     is_perf, events_in_session, unique_event_types, n_brands, n_models, any_car_detail, is_big_city,
     is_top_brand, has_model, NULL]::DOUBLE[] AS numbers,
    [utm_medium, device_category, geo_country, geo_city, traffic_group, car_brand, car_model, brand_model]
        AS categories
FROM each_basis LEFT JOIN kept_values USING (basis)
