WITH segments AS (
    SELECT target, avg(target) OVER () AS overall,
        unnest(categorical_features || ['utm_medium_norm', 'visit_hour', 'visit_dow']) AS dimension,
        unnest(categories || [utm_medium_norm, visit_hour::VARCHAR, visit_dow::VARCHAR]) AS segment
    FROM pooled_visits JOIN text_rules ON basis = 'all'
)
SELECT dimension, segment, count(*) AS n_sessions, sum(target)::BIGINT AS n_converted,
    avg(target) AS conversion_rate, avg(target) / nullif(max(overall), 0) AS lift
FROM segments
GROUP BY dimension, segment
