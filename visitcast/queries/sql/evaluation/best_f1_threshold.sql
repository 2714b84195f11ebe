SELECT model_version, threshold, tp, fp, conversions - tp AS fn, 2 * tp / (2 * tp + fp + fn) AS f1
FROM blend_sweep WHERE conversions > 0
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold DESC) = 1
