SELECT DISTINCT model_version, round(proba, 9) AS threshold,
    count(*) FILTER (label = 1) OVER flagged AS tp,
    count(*) FILTER (label = 0) OVER flagged AS fp,
    count(*) FILTER (label = 1) OVER (PARTITION BY model_version) AS conversions
FROM labelled_blends
WINDOW flagged AS (PARTITION BY model_version ORDER BY round(proba, 9) DESC)
