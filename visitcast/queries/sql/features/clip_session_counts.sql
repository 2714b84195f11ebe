SELECT session_id,
    CASE WHEN visit_number >= 0 THEN ln(1.0 + visit_number) END AS log1p_visit_number,
    CASE WHEN visit_number IS NOT NULL THEN least(visit_number, quantile_cont(visit_number, 0.99) OVER ()) END
        AS visit_number_clip,
    ln(1 + events_in_session) AS log1p_events_in_session,
    least(events_in_session, quantile_cont(events_in_session, 0.99) OVER ()) AS events_in_session_clip,
    ln(1 + unique_event_types) AS log1p_unique_event_types,
    least(unique_event_types, quantile_cont(unique_event_types, 0.99) OVER ()) AS unique_event_types_clip
FROM sessions_with_activity
