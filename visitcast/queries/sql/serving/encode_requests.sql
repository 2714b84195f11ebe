-- records: request_records
SELECT record_id AS request_id, list(encoded ORDER BY feature_no) AS features FROM encoded_values GROUP BY ALL
