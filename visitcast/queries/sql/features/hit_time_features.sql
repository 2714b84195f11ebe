WITH read AS (
    SELECT session_id,
        CASE WHEN regexp_full_match(hit_number, decimal_number) THEN try_cast(hit_number AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(hit_time, decimal_number) THEN try_cast(hit_time AS DOUBLE) END AS seconds,
        CASE WHEN regexp_full_match(hit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND hit_date >= '0001'
            THEN try_cast(hit_date AS DATE) END AS day
    FROM web_hits JOIN text_rules ON true
)
SELECT session_id,
    CASE WHEN abs(number) <= 1e9 THEN round_even(number, 0)::BIGINT END AS hit_number,
    CASE WHEN abs(seconds) <= 1e9 THEN round_even(seconds, 0)::BIGINT END AS hit_time,
    floor(hit_time / 86400)::BIGINT AS hit_day_offset,
    hit_time - hit_day_offset * 86400 AS hit_sec_in_day,
    day::TIMESTAMP + to_seconds(coalesce(hit_time, 0)) AS hit_datetime,
    hour(hit_datetime)::INTEGER AS hit_hour,
    (isodow(hit_datetime) - 1)::INTEGER AS hit_dow,
    coalesce(hit_dow IN (5, 6), false)::INTEGER AS is_weekend_hit
FROM read
