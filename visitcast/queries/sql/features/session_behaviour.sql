SELECT session_id,
    (count(target_action) > 0)::INTEGER AS target,
    count(event_action) AS events_in_session,
    count(DISTINCT event_action) AS unique_event_types
FROM web_hits LEFT JOIN target_actions ON event_action = target_action
WHERE session_id IS NOT NULL
GROUP BY session_id
