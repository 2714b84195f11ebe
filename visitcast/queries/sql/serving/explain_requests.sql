SELECT request_id, member_name, member_proba, weight, weight * member_proba AS weighted,
    proba AS proba_blend, threshold_used, y_hat
FROM score_requests JOIN record_member_probabilities ON record_id = request_id
