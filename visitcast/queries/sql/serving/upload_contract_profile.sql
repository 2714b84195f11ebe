WITH counted AS (
    SELECT upload_id, f.feature AS column_name,
        count(*) - count(texts[feature_no + 1]) AS n_missing,
        count(texts[feature_no + 1]) - count(coalesce(numbers[feature_no + 1], share)) AS n_invalid
    FROM upload_records
    JOIN release_features f USING (model_version)
    LEFT JOIN release_shares s ON s.model_version = 'v4' AND s.feature = f.feature AND category = texts[feature_no + 1]
    GROUP BY ALL
), listed AS (
    SELECT DISTINCT upload_id, names, numeric_features, categorical_features,
        unnest(list_concat(numeric_features, categorical_features, names)) AS column_name
    FROM upload_headers JOIN text_rules ON true
)
SELECT upload_id, column_name,
    CASE
        WHEN list_contains(numeric_features, column_name) THEN 'numeric'
        WHEN list_contains(categorical_features, column_name) THEN 'categorical'
        ELSE 'extra'
    END AS kind,
    coalesce(list_contains(names, column_name), false) AS in_header,
    (SELECT count(*) FROM upload_records r WHERE r.upload_id = listed.upload_id) AS n_rows,
    CASE WHEN kind != 'extra' THEN coalesce(counted.n_missing, 0) END AS n_missing,
    CASE WHEN kind != 'extra' THEN coalesce(counted.n_invalid, 0) END AS n_invalid
FROM listed LEFT JOIN counted USING (upload_id, column_name)
