SELECT value_rank, user_id, order_count, refund_event_count, net_revenue_local, net_revenue_usd,
       first_purchase_date, last_purchase_date
FROM ranked_customers WHERE value_rank <= 100
