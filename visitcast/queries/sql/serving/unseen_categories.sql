WITH sent AS (
    SELECT model_version, received_at, unnest(categorical_features) AS feature, unnest(categories) AS category
    FROM request_records JOIN text_rules ON true
)
SELECT feature, category, count(*) AS n_requests, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM sent ANTI JOIN release_shares USING (model_version, feature, category)
WHERE category IS NOT NULL
GROUP BY ALL
