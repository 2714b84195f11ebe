SELECT DISTINCT member_name, raw_score AS threshold,
    count(*) FILTER (converted = 1) OVER flagged AS tp,
    count(*) FILTER (converted = 0) OVER flagged AS fp,
    tp / (tp + fp) AS precision,
    tp / nullif(sum(converted) OVER member, 0) AS recall,
    fp / nullif(sum(1 - converted) OVER member, 0) AS false_positive_rate
FROM usable_scores
WINDOW member AS (PARTITION BY member_name), flagged AS (PARTITION BY member_name ORDER BY raw_score DESC)
