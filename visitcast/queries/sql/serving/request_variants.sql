-- Each request once as it is (left_out -1), and once without each feature.
SELECT model_version, row_number() OVER (ORDER BY r.record_id, left_out) AS record_id,
    r.record_id AS request_id, threshold_mode, left_out,
    [CASE WHEN i != left_out THEN numbers[i + 1] END FOR i IN range(20)] AS numbers,
    [CASE WHEN i != left_out THEN categories[i - 19] END FOR i IN range(20, 28)] AS categories
FROM request_records r, range(-1, 28) AS positions(left_out)
