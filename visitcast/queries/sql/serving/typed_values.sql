-- The values that the boxes of each form entry give.
WITH boxes AS (
    SELECT entry_id, unnest(form_fields, recursive := true), generate_subscripts(form_fields, 1) AS place
    FROM form_entries
), read AS (
    SELECT entry_id, field_name,
        CASE WHEN list_contains(numeric_features, field_name)
            AND regexp_full_match(replace(typed, ',', '.'), decimal_number)
            THEN replace(typed, ',', '.')::DOUBLE END AS number_value,
        CASE WHEN NOT list_contains(numeric_features, field_name) THEN nullif(typed, '') END AS text_value
    FROM boxes JOIN text_rules ON true
    QUALIFY place = max(place) OVER (PARTITION BY entry_id, field_name)
)
SELECT * FROM read WHERE number_value IS NOT NULL OR text_value IS NOT NULL
