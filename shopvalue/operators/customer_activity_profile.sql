-- Activity by plain distinct counts over a join with all events.
SELECT c.user_id, any_value(c.order_count) AS order_count, any_value(c.net_revenue_local) AS net_revenue_local,
  any_value(c.net_revenue_usd) AS net_revenue_usd, any_value(c.last_purchase_date) AS last_purchase_date,
  count(DISTINCT s.event_day) AS visit_days, max(s.event_day) AS last_visit_date, count(DISTINCT s.session_key) AS sessions,
  count(DISTINCT s.session_key) FILTER (WHERE s.event_day > c.last_purchase_date) AS sessions_since_purchase,
  count(DISTINCT s.session_key) FILTER (WHERE s.event_day > c.last_purchase_date AND s.event_name = 'add_to_cart')
    AS cart_sessions_since_purchase
FROM customer_summary c LEFT JOIN session_frame s ON s.user_id = c.user_id AND s.event_name <> 'refund'
GROUP BY c.user_id
