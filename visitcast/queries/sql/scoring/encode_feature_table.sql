-- records: session_records
SELECT session_id, target, list(encoded ORDER BY feature_no) AS features
FROM visits JOIN encoded_values ON record_id = line_no
WHERE model_version = 'v4'
GROUP BY ALL
