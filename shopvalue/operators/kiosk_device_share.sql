-- Per month: traffic and deduplicated orders from devices that carried two or more user ids.
WITH shared AS (
  SELECT user_pseudo_id AS device
  FROM session_frame
  WHERE user_pseudo_id IS NOT NULL
  GROUP BY 1
  HAVING count(DISTINCT user_id) >= 2
),
traffic AS (
  SELECT month,
    count(DISTINCT user_pseudo_id) AS devices,
    count(DISTINCT user_pseudo_id) FILTER (WHERE s.device IS NOT NULL) AS shared_devices,
    count(*) AS events,
    count(*) FILTER (WHERE s.device IS NOT NULL) AS shared_device_events,
    count(DISTINCT session_key) AS sessions,
    count(DISTINCT session_key) FILTER (WHERE s.device IS NOT NULL) AS shared_device_sessions
  FROM session_frame f LEFT JOIN shared s ON f.user_pseudo_id = s.device
  GROUP BY month
),
orders AS (
  SELECT month,
    count(*) AS orders,
    count(*) FILTER (WHERE s.device IS NOT NULL) AS shared_device_orders
  FROM kept_commerce k LEFT JOIN shared s ON k.user_pseudo_id = s.device
  WHERE event_name = 'purchase'
  GROUP BY month
)
SELECT t.month, devices, shared_devices,
  shared_devices::DOUBLE / nullif(devices, 0) AS shared_device_rate,
  events, shared_device_events, shared_device_events::DOUBLE / nullif(events, 0) AS event_share,
  sessions, shared_device_sessions, shared_device_sessions::DOUBLE / nullif(sessions, 0) AS session_share,
  coalesce(o.orders, 0) AS orders, coalesce(o.shared_device_orders, 0) AS shared_device_orders,
  coalesce(o.shared_device_orders, 0)::DOUBLE / nullif(coalesce(o.orders, 0), 0) AS order_share
FROM traffic t LEFT JOIN orders o USING (month)
