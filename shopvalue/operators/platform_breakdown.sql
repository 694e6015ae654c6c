-- Traffic and deduplicated commerce per month and platform; shares of the month.
WITH traffic AS (
  SELECT month, coalesce(platform, 'UNKNOWN') AS platform,
    count(*) AS events,
    count(DISTINCT analytics_user_key) AS users,
    count(DISTINCT analytics_user_key) FILTER (WHERE active_event) AS active_users,
    count(DISTINCT session_key) AS sessions,
    count(DISTINCT session_key) FILTER (WHERE session_engaged) AS engaged_sessions
  FROM session_frame
  GROUP BY 1, 2
),
commerce AS (
  SELECT month, coalesce(platform, 'UNKNOWN') AS platform,
    count(*) FILTER (WHERE event_name = 'purchase') AS orders,
    count(*) FILTER (WHERE event_name = 'refund') AS refund_events,
    count(DISTINCT analytics_user_key) FILTER (WHERE event_name = 'purchase') AS purchasers,
    sum(CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue, 0.0) ELSE 0.0 END) AS gross_revenue_local,
    sum(CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue, 0.0) ELSE 0.0 END)
      - sum(CASE WHEN event_name = 'refund' THEN coalesce(ecommerce.refund_value, 0.0) ELSE 0.0 END) AS net_revenue_local,
    sum(CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue_in_usd, 0.0) ELSE 0.0 END) AS gross_revenue_usd,
    sum(CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue_in_usd, 0.0) ELSE 0.0 END)
      - sum(CASE WHEN event_name = 'refund' THEN coalesce(ecommerce.refund_value_in_usd, 0.0) ELSE 0.0 END) AS net_revenue_usd
  FROM kept_commerce
  GROUP BY 1, 2
),
joined AS (
  SELECT t.*,
    coalesce(c.orders, 0) AS orders, coalesce(c.refund_events, 0) AS refund_events,
    coalesce(c.purchasers, 0) AS purchasers,
    coalesce(c.gross_revenue_local, 0.0) AS gross_revenue_local,
    coalesce(c.net_revenue_local, 0.0) AS net_revenue_local,
    coalesce(c.gross_revenue_usd, 0.0) AS gross_revenue_usd,
    coalesce(c.net_revenue_usd, 0.0) AS net_revenue_usd
  FROM traffic t LEFT JOIN commerce c USING (month, platform)
)
SELECT month, platform, events, users, active_users, sessions, engaged_sessions,
  engaged_sessions::DOUBLE / nullif(sessions, 0) AS engagement_rate,
  orders, refund_events, purchasers,
  purchasers::DOUBLE / nullif(active_users, 0) AS purchaser_rate,
  gross_revenue_local, net_revenue_local, gross_revenue_usd, net_revenue_usd,
  events::DOUBLE / nullif(sum(events) OVER m, 0) AS event_share,
  orders::DOUBLE / nullif(sum(orders) OVER m, 0) AS order_share,
  net_revenue_local / nullif(sum(net_revenue_local) OVER m, 0) AS net_revenue_share_local,
  net_revenue_usd / nullif(sum(net_revenue_usd) OVER m, 0) AS net_revenue_share_usd
FROM joined
WINDOW m AS (PARTITION BY month)
