WITH session_texts AS (SELECT COLUMNS(* EXCLUDE (line_no, loaded_at))::VARCHAR FROM web_sessions),
hit_texts AS (SELECT * EXCLUDE (loaded_at) FROM web_hits),
counted AS (
    SELECT 'web_sessions' AS table_name, column_name, value, count(*) AS n
    FROM session_texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY ALL
    UNION ALL
    SELECT 'web_hits', column_name, value, count(*)
    FROM hit_texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY ALL
    UNION ALL
    SELECT 'web_sessions', column_name, NULL, 0 FROM (DESCRIBE web_sessions) WHERE column_name NOT IN ('line_no', 'loaded_at')
    UNION ALL
    SELECT 'web_hits', column_name, NULL, 0 FROM (DESCRIBE web_hits) WHERE column_name != 'loaded_at'
)
SELECT table_name, column_name, sum(n)::BIGINT AS n_rows,
    coalesce(max(n) FILTER (value IS NULL), 0) AS n_null,
    coalesce(max(n) FILTER (value = ''), 0) AS n_empty,
    count(value) AS n_distinct,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY ALL
