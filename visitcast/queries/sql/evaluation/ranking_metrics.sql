-- ROC-AUC from the sum of the converted rows' mid-ranks.
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank, avg(converted) OVER falling AS hit_rate
    FROM usable_scores
    WINDOW rising AS (PARTITION BY member_name ORDER BY raw_score),
        falling AS (PARTITION BY member_name ORDER BY raw_score DESC)
)
SELECT member_name, count(*) AS n_rows, sum(converted)::BIGINT AS n_converted,
    (avg(mid_rank) FILTER (converted = 1) - (n_converted + 1) / 2) / nullif(n_rows - n_converted, 0) AS roc_auc,
    avg(hit_rate) FILTER (converted = 1) AS average_precision
FROM ranked
GROUP BY member_name
