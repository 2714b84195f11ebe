WITH parts AS (
    SELECT line_no, session_id,
        CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND visit_date >= '0001'
            THEN try_cast(visit_date AS DATE) END AS day,
        [try_cast(p AS INTEGER)
         FOR p IN string_split(regexp_extract(visit_time, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}'), ':')] AS hms
    FROM web_sessions
)
SELECT line_no, session_id,
    day::TIMESTAMP + to_seconds(
        CASE WHEN hms[1] <= 23 AND hms[2] <= 59 AND hms[3] <= 59 THEN hms[1] * 3600 + hms[2] * 60 + hms[3] ELSE 0 END
    ) AS visit_datetime,
    hour(visit_datetime)::INTEGER AS visit_hour,
    (isodow(visit_datetime) - 1)::INTEGER AS visit_dow,
    coalesce(visit_dow IN (5, 6), false)::INTEGER AS is_weekend,
    sin(2 * pi() * visit_hour / 24) AS hour_sin,
    cos(2 * pi() * visit_hour / 24) AS hour_cos,
    sin(2 * pi() * visit_dow / 7) AS dow_sin,
    cos(2 * pi() * visit_dow / 7) AS dow_cos
FROM parts
