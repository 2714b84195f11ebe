-- Each non-empty line with the texts of the 28 features as a list.
WITH split AS (
    SELECT *,
        [CASE WHEN r[1] = '"' THEN replace(r[2:-2], '""', '"') ELSE r END
         FOR r IN regexp_extract_all(',' || line_text, csv_field, 1)] AS fields
    FROM upload_lines JOIN upload_headers USING (upload_id) JOIN text_rules ON true
    WHERE line_text != ''
), judged AS (
    SELECT *, coalesce(regexp_full_match(line_text, csv_record) AND len(fields) <= len(names), false) AS accepted
    FROM split
)
SELECT upload_id, row_no, line_text, threshold_mode, accepted,
    [CASE WHEN accepted AND NOT list_contains(missing_markers, f) THEN f END
     FOR f IN [fields[list_position(names, name)] FOR name IN numeric_features || categorical_features]] AS texts
FROM judged
