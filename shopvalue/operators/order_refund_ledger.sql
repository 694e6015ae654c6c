SELECT source_transaction_id,
  count(*) FILTER (WHERE event_name = 'purchase') AS purchase_rows,
  count(*) FILTER (WHERE event_name = 'refund') AS refund_rows,
  CASE WHEN bool_or(event_name = 'purchase' AND user_id IS NOT NULL)
       THEN count(*) FILTER (WHERE event_name = 'refund' AND user_id IS NULL) ELSE 0 END AS unlinked_refund_rows,
  min(event_date) FILTER (WHERE event_name = 'purchase') AS order_date,
  min(event_date) FILTER (WHERE event_name = 'refund') AS first_refund_date,
  date_diff('day', min(event_date) FILTER (WHERE event_name = 'purchase'),
            min(event_date) FILTER (WHERE event_name = 'refund')) AS days_to_first_refund,
  sum(gross_revenue_local) AS gross_revenue_local, sum(refund_revenue_local) AS refund_revenue_local,
  sum(net_revenue_local) AS net_revenue_local, sum(gross_revenue_usd) AS gross_revenue_usd,
  sum(refund_revenue_usd) AS refund_revenue_usd, sum(net_revenue_usd) AS net_revenue_usd
FROM transaction_base WHERE source_transaction_id IS NOT NULL GROUP BY source_transaction_id
