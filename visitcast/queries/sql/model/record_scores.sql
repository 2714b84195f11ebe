SELECT model_version, record_id, best_f1, high_recall,
    sum(weight * member_proba) AS proba,
    (proba >= best_f1)::INTEGER AS y_hat
FROM record_member_probabilities JOIN release_thresholds USING (model_version)
GROUP BY model_version, record_id, best_f1, high_recall
