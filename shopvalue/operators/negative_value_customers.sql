SELECT user_id, order_count, refund_event_count, gross_revenue_local, refund_revenue_local,
       net_revenue_local, gross_revenue_usd, refund_revenue_usd, net_revenue_usd
FROM customer_summary WHERE net_revenue_local < 0 OR net_revenue_usd < 0
