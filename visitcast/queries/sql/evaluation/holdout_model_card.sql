WITH ranked AS (
    SELECT target, y_hat,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(target) OVER falling AS hit_rate,
        rank() OVER falling <= ceil(count(*) OVER () / 10) AS in_top_decile
    FROM scored_sessions
    WHERE model_version = 'v4' AND visit_datetime::DATE BETWEEN '2021-11-01' AND '2021-12-31'
    WINDOW rising AS (ORDER BY round(proba, 9)), falling AS (ORDER BY round(proba, 9) DESC)
)
SELECT 'v4' AS model_version, count(*) AS n_sessions, count(*) FILTER (target = 1) AS n_converted,
    (avg(mid_rank) FILTER (target = 1) - (n_converted + 1) / 2) / nullif(n_sessions - n_converted, 0) AS roc_auc,
    avg(hit_rate) FILTER (target = 1) AS average_precision,
    avg(target) FILTER (in_top_decile) AS top_decile_precision,
    sum(target * y_hat) / greatest(sum(target + y_hat), 1)
        + sum((1 - target) * (1 - y_hat)) / greatest(sum(2 - target - y_hat), 1) AS f1_macro
FROM ranked
