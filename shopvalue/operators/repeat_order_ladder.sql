WITH numbered AS (
  SELECT gross_revenue_usd, row_number() OVER w AS order_number,
    epoch_us(lead(event_timestamp) OVER w) - epoch_us(event_timestamp) AS gap
  FROM transaction_base WHERE event_name = 'purchase' AND user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, gross_revenue_usd)
)
SELECT order_number, count(*) AS customers, count(gap) AS customers_with_next,
  count(gap) / count(*) AS next_order_rate,
  quantile_disc(gap, 0.5) / 86400000000.0 AS median_days_to_next,
  avg(gross_revenue_usd) AS average_order_value_usd
FROM numbered GROUP BY order_number
