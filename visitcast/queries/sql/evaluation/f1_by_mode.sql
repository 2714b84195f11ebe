WITH modes AS (
    SELECT model_version, unnest(['bestF1', 'hi_recall']) AS threshold_mode,
        unnest([best_f1, high_recall]) AS threshold_used
    FROM release_thresholds
), matrices AS (
    SELECT modes.*,
        count(*) FILTER (proba >= threshold_used AND label = 1) AS tp,
        count(*) FILTER (proba >= threshold_used AND label = 0) AS fp,
        count(*) FILTER (proba < threshold_used AND label = 1) AS fn,
        count(*) FILTER (proba < threshold_used AND label = 0) AS tn
    FROM modes LEFT JOIN labelled_blends USING (model_version)
    GROUP BY ALL
)
SELECT *, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, (f1 + 2 * tn / greatest(2 * tn + fp + fn, 1)) / 2 AS f1_macro
FROM matrices
