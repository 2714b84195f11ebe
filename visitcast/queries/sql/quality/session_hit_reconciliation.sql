WITH session_counts AS (SELECT session_id, count(*) AS session_rows FROM web_sessions GROUP BY ALL),
hit_counts AS (
    SELECT session_id, sum(n) AS hits, sum(n) - count(*) AS repeats
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS n FROM web_hits GROUP BY ALL)
    GROUP BY session_id
), ids AS (
    SELECT coalesce(s.session_id, h.session_id) AS id, session_rows, hits, repeats,
        CASE
            WHEN id IS NULL THEN 'null_id'
            WHEN session_rows > 0 AND hits > 0 THEN 'matched'
            WHEN session_rows > 0 THEN 'no_hits'
            ELSE 'no_session'
        END AS status
    FROM session_counts s FULL JOIN hit_counts h ON s.session_id = h.session_id
)
SELECT status, count(id) AS n_ids,
    coalesce(sum(session_rows), 0)::BIGINT AS n_session_rows,
    coalesce(sum(hits), 0)::BIGINT AS n_hits,
    coalesce(sum(repeats), 0)::BIGINT AS n_repeated_hits,
    count(*) FILTER (target = 1) AS n_converted
FROM (VALUES ('matched'), ('no_hits'), ('no_session'), ('null_id')) AS statuses(status)
LEFT JOIN ids USING (status)
LEFT JOIN session_behaviour ON session_id = id
GROUP BY status
