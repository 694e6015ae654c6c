-- Observed value per identified customer.
WITH bounds AS (SELECT max(event_date) AS analysis_end_date FROM transaction_base),
per_user AS (
  SELECT
    user_id,
    min(event_date) FILTER (WHERE event_name = 'purchase') AS first_purchase_date,
    max(event_date) FILTER (WHERE event_name = 'purchase') AS last_purchase_date,
    CAST(sum(purchase_event) AS BIGINT) AS order_count,
    CAST(sum(refund_event) AS BIGINT) AS refund_event_count,
    sum(gross_revenue_local) AS gross_revenue_local,
    sum(refund_revenue_local) AS refund_revenue_local,
    sum(net_revenue_local) AS net_revenue_local,
    sum(gross_revenue_usd) AS gross_revenue_usd,
    sum(refund_revenue_usd) AS refund_revenue_usd,
    sum(net_revenue_usd) AS net_revenue_usd
  FROM transaction_base
  WHERE user_id IS NOT NULL
  GROUP BY user_id
  HAVING sum(purchase_event) > 0
)
SELECT
  user_id, first_purchase_date, last_purchase_date,
  CAST(date_trunc('month', first_purchase_date) AS DATE) AS first_purchase_month,
  order_count, refund_event_count, order_count >= 2 AS repeat_customer,
  CAST(date_diff('day', first_purchase_date, last_purchase_date) AS BIGINT) AS purchase_span_days,
  CAST(date_diff('day', first_purchase_date, analysis_end_date) AS BIGINT) AS observed_days_since_first_purchase,
  CAST(date_diff('day', last_purchase_date, analysis_end_date) AS BIGINT) AS days_since_last_purchase,
  gross_revenue_local, refund_revenue_local, net_revenue_local,
  gross_revenue_local / nullif(order_count, 0) AS average_order_value_local,
  gross_revenue_usd, refund_revenue_usd, net_revenue_usd,
  gross_revenue_usd / nullif(order_count, 0) AS average_order_value_usd,
  analysis_end_date
FROM per_user, bounds
