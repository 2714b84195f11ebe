SELECT session_id, member_name, raw_score, calibrated FROM calibrated_validation_scores WHERE model_version = 'v4'
