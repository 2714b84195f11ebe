WITH sent AS (
    SELECT unnest(categorical_features) AS feature, unnest(categories) AS value
    FROM request_records JOIN text_rules ON true
)
SELECT feature, place, category, share, count(*) FILTER (value = category) AS n_requests,
    n_requests / nullif(count(value), 0) AS request_share
FROM top_categories LEFT JOIN sent USING (feature)
WHERE model_version = 'v4'
GROUP BY feature, place, category, share
