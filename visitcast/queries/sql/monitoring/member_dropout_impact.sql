WITH subsets AS (
    SELECT 'v4' AS model_version, members, unnest(string_split(members, '+')) AS member_name
    FROM unnest(['cat', 'xgb', 'lgb', 'cat+xgb', 'cat+lgb', 'xgb+lgb', 'cat+xgb+lgb']) AS named(members)
), rescaled AS (
    SELECT model_version, members, member_name,
        CASE WHEN sum(stored_weight) OVER subset > 0 AND max(stored_total) OVER subset > 0
            THEN coalesce(stored_weight, 0) / sum(stored_weight) OVER subset
            ELSE 1 / count(*) OVER subset
        END AS share
    FROM subsets LEFT JOIN stored_weights USING (model_version, member_name)
    WINDOW subset AS (PARTITION BY members)
), blends AS (
    SELECT model_version, members, record_id AS line_no, sum(share * member_proba) AS p
    FROM rescaled JOIN record_member_probabilities USING (model_version, member_name)
    GROUP BY ALL
)
SELECT members, count(p) AS n_sessions, avg(p) AS mean_proba, avg((p - target) ** 2) AS brier,
    count(*) FILTER (p >= best_f1) AS n_flagged,
    count(*) FILTER ((p >= best_f1)::INTEGER != y_hat) AS n_flipped
FROM blends JOIN scored_sessions USING (model_version, line_no) JOIN release_thresholds USING (model_version)
RIGHT JOIN (SELECT DISTINCT members FROM subsets) USING (members)
GROUP BY members
