SELECT model_version, threshold, tp + fp AS n_flagged, tp, tp / conversions AS recall, tp / n_flagged AS precision
FROM blend_sweep WHERE conversions > 0 AND 10 * tp >= 9 * conversions
QUALIFY threshold = max(threshold) OVER (PARTITION BY model_version)
