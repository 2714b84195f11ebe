SELECT visit_datetime::DATE AS visit_day,
    (row_number() OVER (PARTITION BY visit_day ORDER BY round(proba, 9) DESC, session_id))::INTEGER AS place,
    session_id, proba, traffic_group, brand_model, target
FROM scored_sessions
WHERE model_version = 'v4' AND session_id IS NOT NULL AND visit_datetime IS NOT NULL
QUALIFY place <= 10
