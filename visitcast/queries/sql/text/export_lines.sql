-- Every line of both exports with its outcome and its cells.
WITH lines AS (
    SELECT 'session_csv' AS source, *,
        'session_id,client_id,visit_date,visit_time,visit_number,utm_source,utm_medium,utm_campaign,'
        || 'utm_adcontent,utm_keyword,device_category,device_os,device_brand,device_model,'
        || 'device_screen_resolution,device_browser,geo_country,geo_city' AS header
    FROM session_csv
    UNION ALL
    SELECT 'hit_csv', *,
        'session_id,hit_date,hit_time,hit_number,hit_type,hit_referer,hit_page_path,event_category,'
        || 'event_action,event_label,event_value'
    FROM hit_csv
), split AS (
    SELECT *,
        regexp_replace(line_text, '^\x{FEFF}', '') AS body,
        regexp_extract_all(',' || body, csv_field, 1) AS raw_fields,
        len(string_split(header, ',')) AS width
    FROM lines JOIN text_rules ON true
)
SELECT source, file_name, line_no,
    CASE
        WHEN body IN ('', header) THEN 'skipped'
        WHEN NOT regexp_full_match(body, csv_record) THEN 'bad_quoting'
        WHEN len(raw_fields) > width THEN 'too_many'
        WHEN len(raw_fields) < width THEN 'padded'
        ELSE 'complete'
    END AS outcome,
    [CASE WHEN NOT list_contains(missing_markers, f) THEN f END
     FOR f IN [CASE WHEN r[1] = '"' THEN replace(r[2:-2], '""', '"') ELSE r END FOR r IN raw_fields]] AS cells
FROM split
