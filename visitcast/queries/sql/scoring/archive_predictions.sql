SELECT run_id, session_id, proba, y_hat
FROM scored_sessions JOIN (VALUES ('run_a', 'v3'), ('run_b', 'v4')) AS runs(run_id, model_version) USING (model_version)
