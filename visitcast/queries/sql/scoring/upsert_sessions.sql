WITH offers AS (
    SELECT session_id, strftime(loaded_at, '%Y-%m') AS load, max(line_no) AS line_no FROM web_sessions GROUP BY ALL
), taken AS (
    SELECT * FROM offers QUALIFY line_no = max(line_no) OVER (PARTITION BY session_id ORDER BY load)
), history AS (
    SELECT max(line_no) AS line_no, min(load) AS first_load, max(load) AS last_load,
        (count(*) - 1)::INTEGER AS n_updates
    FROM taken GROUP BY session_id
)
SELECT * EXCLUDE (loaded_at) FROM web_sessions JOIN history USING (line_no)
