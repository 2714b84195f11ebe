SELECT model_version, e.entry_id AS record_id,
    list(
        CASE WHEN regexp_full_match(text_value, feature_number) THEN trim(text_value)::DOUBLE ELSE number_value END
        ORDER BY feature_no
    ) FILTER (feature_no < 20) AS numbers,
    list(text_value ORDER BY feature_no) FILTER (feature_no >= 20) AS categories
FROM form_entries e
JOIN release_features ON model_version = 'v4'
JOIN text_rules ON true
LEFT JOIN merge_form_overrides m ON m.entry_id = e.entry_id AND field_name = feature
GROUP BY ALL
