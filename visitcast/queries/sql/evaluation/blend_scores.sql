WITH highest AS (
    SELECT model_version, session_id, member_name, arg_max(calibrated, raw_score) AS calibrated
    FROM calibrated_validation_scores WHERE session_id IS NOT NULL GROUP BY ALL
)
SELECT model_version, session_id, n_members::INTEGER AS n_members, sum(weight * calibrated) AS proba
FROM highest JOIN active_members USING (model_version, member_name)
GROUP BY model_version, session_id, n_members
HAVING count(*) = n_members
