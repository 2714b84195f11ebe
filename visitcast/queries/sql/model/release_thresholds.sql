WITH files AS (SELECT model_version, try_cast(thresholds_json AS JSON) AS file FROM model_releases)
SELECT model_version,
    coalesce(try_cast(coalesce(file -> 'bestF1', file -> 'thr_bestF1_valid') ->> '$' AS DOUBLE), 0.5) AS best_f1,
    coalesce(try_cast(
        coalesce(file -> 'hi_recall', file -> 'hi-recall', file -> 'thr_highRecall_valid') ->> '$' AS DOUBLE
    ), 0.5) AS high_recall
FROM files
