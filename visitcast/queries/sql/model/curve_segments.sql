-- Each curve as straight pieces over [low, high), with a level piece before and after the knots.
SELECT model_version, member_name, raw_score AS low, coalesce(lead(raw_score) OVER curve, 2) AS high,
    calibrated AS height, coalesce(lead(calibrated) OVER curve - calibrated, 0) AS rise
FROM calibration_knots
WINDOW curve AS (PARTITION BY model_version, member_name ORDER BY raw_score)
UNION ALL
SELECT model_version, member_name, -1, min(raw_score), min(calibrated), 0
FROM calibration_knots GROUP BY model_version, member_name
