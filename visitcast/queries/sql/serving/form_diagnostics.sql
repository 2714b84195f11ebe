WITH lists AS (
    SELECT entry_id,
        list(field_name ORDER BY field_name) AS present,
        list(field_name ORDER BY field_name) FILTER (source = 'json' AND t.entry_id IS NOT NULL) AS replaced,
        list(field_name ORDER BY field_name) FILTER (m.number_value IS NULL) AS without_number
    FROM merge_form_overrides m LEFT JOIN typed_values t USING (entry_id, field_name)
    GROUP BY entry_id
)
SELECT entry_id, coalesce(len(present), 0)::INTEGER AS n_present,
    [f FOR f IN numeric_features || categorical_features IF NOT list_contains(coalesce(present, []), f)] AS missing,
    [f FOR f IN coalesce(present, []) IF NOT list_contains(numeric_features || categorical_features, f)] AS extra,
    coalesce(replaced, []) AS overridden,
    [f FOR f IN coalesce(without_number, []) IF list_contains(numeric_features, f)] AS non_numeric
FROM form_entries LEFT JOIN lists USING (entry_id) JOIN text_rules ON true
