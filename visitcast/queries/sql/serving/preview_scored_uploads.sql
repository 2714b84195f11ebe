SELECT upload_id, row_no, (row_number() OVER (PARTITION BY upload_id ORDER BY row_no))::INTEGER AS place,
    proba, y_hat
FROM score_uploads
QUALIFY place <= 50
