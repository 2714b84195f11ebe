-- Each upload with the names in its header; null if the header cannot be read.
WITH headers AS (SELECT *, regexp_replace(header_line, '^\x{FEFF}', '') AS header FROM uploads)
SELECT upload_id, threshold_mode,
    CASE WHEN header != '' AND regexp_full_match(header, csv_record) THEN
        [CASE WHEN r[1] = '"' THEN replace(r[2:-2], '""', '"') ELSE r END
         FOR r IN regexp_extract_all(',' || header, csv_field, 1)]
    END AS names
FROM headers JOIN text_rules ON true
