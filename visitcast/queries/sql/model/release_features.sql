-- Each release's features by position from 0, with median and bounds where they apply.
WITH listed AS (
    SELECT model_version, prep_params::JSON AS params,
        unnest((params -> 'num_cols')::VARCHAR[] || (params -> 'cat_cols')::VARCHAR[]) AS feature,
        unnest(range(28)) AS feature_no
    FROM model_releases
), marked AS (
    SELECT *, list_contains((params -> 'clip_cols')::VARCHAR[], feature) AS clipped FROM listed
)
SELECT model_version, feature, feature_no,
    coalesce((params -> 'num_medians' -> feature)::DOUBLE, 0) AS median,
    CASE WHEN clipped THEN (params -> 'quantiles' -> feature -> 'lo')::DOUBLE END AS lo,
    CASE WHEN clipped THEN (params -> 'quantiles' -> feature -> 'hi')::DOUBLE END AS hi
FROM marked
