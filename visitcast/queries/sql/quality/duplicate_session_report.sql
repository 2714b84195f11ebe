SELECT session_id, count(*) AS n_rows, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
    count(DISTINCT row(
        client_id, visit_date, visit_time, visit_number, utm_source, utm_medium, utm_campaign, utm_adcontent,
        utm_keyword, device_category, device_os, device_brand, device_model, device_screen_resolution,
        device_browser, geo_country, geo_city
    )) AS n_variants,
    max(loaded_at) > arg_max(loaded_at, line_no) AS late_replaced
FROM web_sessions
GROUP BY session_id
HAVING count(*) > 1
