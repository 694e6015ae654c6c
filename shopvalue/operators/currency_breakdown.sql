SELECT currency, count(*) AS purchase_events, sum(gross_revenue_local) AS gross_revenue_local,
  sum(gross_revenue_usd) AS gross_revenue_usd,
  count(*) FILTER (WHERE local_value_present) AS events_with_local_value,
  count(*) FILTER (WHERE usd_value_present) AS events_with_usd_value
FROM transaction_base WHERE event_name = 'purchase'
GROUP BY currency
