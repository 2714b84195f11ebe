SELECT s.model_version, s.traffic_group, count(*) AS n_sessions, avg(s.proba) AS mean_proba,
    count(*) FILTER (s.y_hat = 1) AS n_flagged,
    avg(abs(s.proba - live.proba)) AS mean_abs_change,
    count(*) FILTER (s.y_hat = 1 AND live.y_hat = 0) AS n_gained,
    count(*) FILTER (s.y_hat = 0 AND live.y_hat = 1) AS n_lost
FROM scored_sessions s JOIN scored_sessions live ON live.line_no = s.line_no AND live.model_version = 'v4'
GROUP BY ALL
