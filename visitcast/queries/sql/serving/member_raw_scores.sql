-- records: upload_records
SELECT upload_id, row_no, member_name, raw_score FROM upload_records JOIN record_raw_scores USING (record_id)
