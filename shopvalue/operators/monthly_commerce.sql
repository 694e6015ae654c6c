SELECT
  month,
  count(*) FILTER (WHERE event_name = 'purchase') AS orders,
  count(*) FILTER (WHERE event_name = 'refund') AS refund_events,
  count(DISTINCT analytics_user_key) FILTER (WHERE event_name = 'purchase') AS purchasers,
  count(DISTINCT user_id) FILTER (WHERE event_name = 'purchase') AS identified_purchasers,
  CAST(coalesce(sum(CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.total_item_quantity, 0) ELSE 0 END), 0) AS DOUBLE) AS items_purchased,
  sum(CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue, 0.0) ELSE 0.0 END) AS gross_revenue_local,
  sum(CASE WHEN event_name = 'refund' THEN coalesce(ecommerce.refund_value, 0.0) ELSE 0.0 END) AS refund_revenue_local,
  sum(CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue, 0.0) ELSE 0.0 END)
    - sum(CASE WHEN event_name = 'refund' THEN coalesce(ecommerce.refund_value, 0.0) ELSE 0.0 END) AS net_revenue_local,
  sum(CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue_in_usd, 0.0) ELSE 0.0 END) AS gross_revenue_usd,
  sum(CASE WHEN event_name = 'refund' THEN coalesce(ecommerce.refund_value_in_usd, 0.0) ELSE 0.0 END) AS refund_revenue_usd,
  sum(CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue_in_usd, 0.0) ELSE 0.0 END)
    - sum(CASE WHEN event_name = 'refund' THEN coalesce(ecommerce.refund_value_in_usd, 0.0) ELSE 0.0 END) AS net_revenue_usd
FROM kept_commerce
GROUP BY month
