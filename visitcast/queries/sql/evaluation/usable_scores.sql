SELECT * FROM validation_scores WHERE raw_score BETWEEN 0 AND 1 AND NOT isnan(raw_score) AND converted IN (0, 1)
