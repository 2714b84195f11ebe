WITH observed AS (
    SELECT strftime(visit_datetime, '%Y-%m') AS visit_month,
        unnest(categorical_features) AS feature, unnest(categories) AS category
    FROM pooled_visits JOIN text_rules ON basis = 'all' AND visit_datetime IS NOT NULL
), counted AS (
    SELECT *, count(*) AS n, n / sum(n) OVER (PARTITION BY visit_month, feature) AS month_share
    FROM observed WHERE category IS NOT NULL GROUP BY visit_month, feature, category
), expected AS (
    SELECT visit_month, feature, category, share
    FROM (SELECT DISTINCT visit_month, feature FROM counted) JOIN release_shares USING (feature)
    WHERE model_version = 'v4'
)
SELECT visit_month, feature, sum(n)::BIGINT AS n_values,
    coalesce(sum(n) FILTER (share IS NULL), 0)::BIGINT AS n_unseen,
    sum(abs(coalesce(month_share, 0) - coalesce(share, 0))) / 2 AS distance
FROM counted FULL JOIN expected USING (visit_month, feature, category)
GROUP BY visit_month, feature
