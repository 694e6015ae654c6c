SELECT
  month,
  gross_revenue_local / nullif(orders, 0) AS average_order_value_local,
  net_revenue_local / nullif(orders, 0) AS net_average_order_value_local,
  net_revenue_local / nullif(active_users, 0) AS ecommerce_arpu_local,
  net_revenue_local / nullif(purchasers, 0) AS ecommerce_arppu_local,
  net_revenue_local / nullif(sessions, 0) AS revenue_per_session_local,
  refund_revenue_local / nullif(gross_revenue_local, 0) AS refund_value_share_local,
  gross_revenue_usd / nullif(orders, 0) AS average_order_value_usd,
  net_revenue_usd / nullif(orders, 0) AS net_average_order_value_usd,
  net_revenue_usd / nullif(active_users, 0) AS ecommerce_arpu_usd,
  net_revenue_usd / nullif(purchasers, 0) AS ecommerce_arppu_usd,
  net_revenue_usd / nullif(sessions, 0) AS revenue_per_session_usd,
  refund_revenue_usd / nullif(gross_revenue_usd, 0) AS refund_value_share_usd
FROM monthly_facts
