-- Each member's last usable entry in its release's weights file.
WITH files AS (
    SELECT model_version, try_cast(weights_json AS JSON) AS file FROM model_releases
), entries AS (
    SELECT model_version, entry.id, try_cast(entry.value ->> '$' AS DOUBLE) AS weight,
        CASE
            WHEN entry.key IN ('CatBoost_calibrated_isotonic', 'CatBoost_calibrated') THEN 'cat'
            WHEN entry.key = 'XGBoost_calibrated' THEN 'xgb'
            WHEN entry.key IN ('LightGBM_calibrated', 'lightgbm') THEN 'lgb'
            ELSE lower(entry.key)
        END AS member_name
    FROM files, json_each(coalesce(file -> 'weights', file)) AS entry
)
SELECT model_version, member_name, arg_max(weight, id) AS stored_weight,
    sum(stored_weight) OVER (PARTITION BY model_version) AS stored_total
FROM entries
WHERE member_name IN ('cat', 'xgb', 'lgb') AND isfinite(weight)
GROUP BY model_version, member_name
