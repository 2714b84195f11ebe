WITH modes AS (
    SELECT model_version, unnest(['bestF1', 'hi-recall', 'HI_RECALL', 'balanced']) AS threshold_mode,
        unnest([best_f1, high_recall, high_recall, best_f1]) AS threshold_used
    FROM release_thresholds
)
SELECT modes.*, count(proba) AS n_sessions, count(*) FILTER (proba >= threshold_used) AS n_flagged
FROM modes LEFT JOIN blend_scores USING (model_version)
GROUP BY ALL
