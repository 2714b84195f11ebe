SELECT line_no, cells[1] AS session_id, cells[2] AS client_id, cells[3] AS visit_date, cells[4] AS visit_time,
    CASE WHEN regexp_full_match(cells[5], '[+-]?[0-9]+') THEN try_cast(cells[5] AS INTEGER) END AS visit_number,
    cells[6] AS utm_source, cells[7] AS utm_medium, cells[8] AS utm_campaign, cells[9] AS utm_adcontent,
    cells[10] AS utm_keyword, cells[11] AS device_category, cells[12] AS device_os, cells[13] AS device_brand,
    cells[14] AS device_model, cells[15] AS device_screen_resolution, cells[16] AS device_browser,
    cells[17] AS geo_country, cells[18] AS geo_city
FROM export_lines
WHERE source = 'session_csv' AND outcome IN ('padded', 'complete')
