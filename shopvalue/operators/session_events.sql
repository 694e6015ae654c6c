SELECT event_day, month, event_name, user_id, user_pseudo_id, analytics_user_key, ga_session_id,
       session_key, session_engaged, active_event
FROM session_frame
