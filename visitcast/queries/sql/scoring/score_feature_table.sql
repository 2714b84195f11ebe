SELECT session_id, proba, y_hat FROM scored_sessions WHERE model_version = 'v4'
