SELECT model_version, proba, label
FROM blend_scores
JOIN (SELECT session_id, max(converted) AS label FROM validation_scores WHERE converted IN (0, 1) GROUP BY ALL)
    USING (session_id)
