WITH limited AS (
    SELECT *, CASE WHEN member_name = 'cat' THEN raw_score ELSE least(greatest(raw_score, 1e-9), 1 - 1e-9) END AS x
    FROM record_raw_scores
)
SELECT l.model_version, record_id, l.member_name, weight,
    coalesce(height + rise * (x - low) / (high - low), x) AS member_proba
FROM limited l
JOIN active_members USING (model_version, member_name)
LEFT JOIN curve_segments c
    ON c.model_version = l.model_version AND c.member_name = l.member_name AND x >= low AND x < high
