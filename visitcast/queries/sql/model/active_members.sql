SELECT model_version, member_name,
    count(*) OVER release AS n_members,
    CASE WHEN sum(stored_weight) OVER release > 0 AND max(stored_total) OVER release > 0
        THEN coalesce(stored_weight, 0) / sum(stored_weight) OVER release
        ELSE 1 / count(*) OVER release
    END AS weight
FROM (SELECT DISTINCT model_version, member_name FROM tree_nodes)
LEFT JOIN stored_weights USING (model_version, member_name)
WINDOW release AS (PARTITION BY model_version)
