-- Daily-shard events with a valid date, with session and user keys.
WITH raw AS (
  SELECT *,
    CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_day,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
    list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value AS engaged_value
  FROM export_events
  WHERE regexp_full_match(source_table, 'events_[0-9]{8}')
)
SELECT *,
  CAST(date_trunc('month', event_day) AS DATE) AS month,
  user_pseudo_id || '-' || CAST(ga_session_id AS VARCHAR) AS session_key,
  CASE WHEN user_id IS NOT NULL THEN 'u:' || user_id
       WHEN user_pseudo_id IS NOT NULL THEN 'p:' || user_pseudo_id END AS analytics_user_key,
  coalesce(engaged_value.int_value, TRY_CAST(engaged_value.string_value AS BIGINT), 0) = 1 AS session_engaged,
  coalesce(is_active_user, false) OR event_name = 'user_engagement' AS active_event
FROM raw
WHERE event_day IS NOT NULL
