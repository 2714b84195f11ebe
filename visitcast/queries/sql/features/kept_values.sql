-- The values that stay when counted over: all sessions, the training period, the first load, each month.
WITH counted_over AS (
    SELECT 'all' AS basis, country, city, brand, model FROM visits
    UNION ALL
    SELECT 'train', country, city, brand, model FROM visits WHERE visit_datetime < '2021-11-01'
    UNION ALL
    SELECT 'first_load', country, city, brand, model FROM first_load_visits
    UNION ALL
    SELECT coalesce(strftime(visit_datetime, '%Y-%m'), 'undated'), country, city, brand, model FROM visits
), ranked AS (
    SELECT basis, kind, value, count(*) AS n,
        row_number() OVER (PARTITION BY basis, kind ORDER BY count(*) DESC, value) AS place
    FROM (UNPIVOT counted_over ON country, city, brand, model INTO NAME kind VALUE value)
    GROUP BY basis, kind, value
)
SELECT basis,
    list(value) FILTER (kind = 'country' AND place <= 10) AS countries,
    list(value) FILTER (kind = 'city' AND place <= 10) AS cities,
    list(value) FILTER (kind = 'brand' AND place <= 10) AS brands,
    list(value) FILTER (kind = 'model' AND n >= 100) AS models
FROM ranked
GROUP BY basis
UNION ALL
SELECT 'live_release',
    list(category) FILTER (feature = 'geo_country'),
    list(category) FILTER (feature = 'geo_city'),
    list(category) FILTER (feature = 'car_brand'),
    list(category) FILTER (feature = 'car_model')
FROM release_shares WHERE model_version = 'v4'
