-- records holds (model_version, record_id, numbers, categories), the lists in feature order.
SELECT r.model_version, record_id, feature_no,
    CASE WHEN feature_no < 20
        THEN least(greatest(coalesce(numbers[feature_no + 1], median), lo), hi)
        ELSE coalesce(share, 0)
    END AS encoded
FROM records r
JOIN release_features f USING (model_version)
LEFT JOIN release_shares s
    ON s.model_version = r.model_version AND s.feature = f.feature AND s.category = categories[feature_no - 19]
