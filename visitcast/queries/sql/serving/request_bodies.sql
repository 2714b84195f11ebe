-- Each distinct request with its features object and mode, and whether it is accepted.
WITH bodies AS (
    SELECT DISTINCT request_id, received_at, url_mode,
        try_cast(regexp_replace(body_json, '^\x{FEFF}', '') AS JSON) AS body
    FROM api_requests
)
SELECT request_id, received_at, body -> '$.features' AS features,
    coalesce(json_type(body, '$.features') = 'OBJECT', false)
        AND coalesce(json_type(body, '$.mode'), 'NULL') IN ('NULL', 'VARCHAR') AS accepted,
    coalesce(nullif(body ->> '$.mode', ''), nullif(url_mode, ''), 'bestF1') AS threshold_mode
FROM bodies
