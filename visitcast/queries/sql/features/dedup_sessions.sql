SELECT * FROM web_sessions QUALIFY line_no = max(line_no) OVER (PARTITION BY session_id)
