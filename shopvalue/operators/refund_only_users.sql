SELECT user_id,
  count(*) FILTER (WHERE event_name = 'refund') AS refund_event_count,
  sum(refund_revenue_local) FILTER (WHERE event_name = 'refund') AS refund_revenue_local,
  sum(refund_revenue_usd) FILTER (WHERE event_name = 'refund') AS refund_revenue_usd,
  min(event_date) FILTER (WHERE event_name = 'refund') AS first_refund_date,
  max(event_date) FILTER (WHERE event_name = 'refund') AS last_refund_date
FROM transaction_base
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) FILTER (WHERE event_name = 'purchase') = 0 AND count(*) FILTER (WHERE event_name = 'refund') > 0
