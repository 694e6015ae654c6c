SELECT
  month,
  engaged_sessions::DOUBLE / nullif(sessions, 0) AS engagement_rate,
  1 - engaged_sessions::DOUBLE / nullif(sessions, 0) AS bounce_rate,
  new_users::DOUBLE / nullif(active_users, 0) AS new_user_rate,
  sessions::DOUBLE / nullif(active_users, 0) AS sessions_per_active_user,
  events::DOUBLE / nullif(active_users, 0) AS events_per_active_user,
  purchase_sessions::DOUBLE / nullif(sessions, 0) AS purchase_session_rate,
  view_item_sessions::DOUBLE / nullif(sessions, 0) AS view_item_session_rate,
  add_to_cart_sessions::DOUBLE / nullif(sessions, 0) AS add_to_cart_session_rate,
  begin_checkout_sessions::DOUBLE / nullif(sessions, 0) AS begin_checkout_session_rate,
  add_to_cart_users::DOUBLE / nullif(view_item_users, 0) AS view_to_cart_user_rate,
  begin_checkout_users::DOUBLE / nullif(add_to_cart_users, 0) AS cart_to_checkout_user_rate,
  purchase_users::DOUBLE / nullif(begin_checkout_users, 0) AS checkout_to_purchase_user_rate,
  purchase_users::DOUBLE / nullif(view_item_users, 0) AS purchase_to_view_user_rate
FROM monthly_traffic
