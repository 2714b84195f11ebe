SELECT session_id, visit_datetime::DATE AS visit_day, target,
    CASE WHEN visit_day < '2021-11-01' THEN 'train' WHEN visit_day <= '2021-12-31' THEN 'holdout' ELSE 'unused' END
        AS split_name
FROM visits
