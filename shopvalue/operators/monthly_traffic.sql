-- Monthly traffic and funnel counts with plain distinct aggregates.
SELECT
  month,
  min(event_day) AS observed_start_date,
  max(event_day) AS observed_end_date,
  count(DISTINCT event_day) AS observed_event_days,
  count(DISTINCT event_day) = day(last_day(month)) AND min(event_day) = month
    AND max(event_day) = last_day(month) AS is_complete_month,
  count(*) AS events,
  count(DISTINCT analytics_user_key) AS total_users,
  count(DISTINCT analytics_user_key) FILTER (WHERE active_event) AS active_users,
  count(DISTINCT user_id) AS identified_users,
  count(DISTINCT analytics_user_key) FILTER (WHERE event_name IN ('first_visit', 'first_open')) AS new_users,
  count(DISTINCT session_key) AS sessions,
  count(DISTINCT session_key) FILTER (WHERE session_engaged) AS engaged_sessions,
  count(DISTINCT analytics_user_key) FILTER (WHERE event_name = 'view_item') AS view_item_users,
  count(DISTINCT analytics_user_key) FILTER (WHERE event_name = 'add_to_cart') AS add_to_cart_users,
  count(DISTINCT analytics_user_key) FILTER (WHERE event_name = 'begin_checkout') AS begin_checkout_users,
  count(DISTINCT analytics_user_key) FILTER (WHERE event_name = 'purchase') AS purchase_users,
  count(DISTINCT session_key) FILTER (WHERE event_name = 'view_item') AS view_item_sessions,
  count(DISTINCT session_key) FILTER (WHERE event_name = 'add_to_cart') AS add_to_cart_sessions,
  count(DISTINCT session_key) FILTER (WHERE event_name = 'begin_checkout') AS begin_checkout_sessions,
  count(DISTINCT session_key) FILTER (WHERE event_name = 'purchase') AS purchase_sessions
FROM session_frame
GROUP BY month
