-- First-purchase-month cohorts; the median is the value at rank ceil(size / 2).
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY first_purchase_month ORDER BY net_revenue_local) AS r_local,
    row_number() OVER (PARTITION BY first_purchase_month ORDER BY net_revenue_usd) AS r_usd,
    count(*) OVER (PARTITION BY first_purchase_month) AS n
  FROM customer_summary
),
g AS (
  SELECT
    first_purchase_month AS cohort_month,
    count(*) AS cohort_size,
    CAST(sum(order_count) AS BIGINT) AS orders,
    count(*) FILTER (WHERE repeat_customer) AS repeat_customers,
    avg(observed_days_since_first_purchase) AS average_observation_days,
    sum(gross_revenue_local) AS gross_revenue_local,
    sum(refund_revenue_local) AS refund_revenue_local,
    sum(net_revenue_local) AS net_revenue_local,
    avg(net_revenue_local) AS average_ltv_local,
    max(net_revenue_local) FILTER (WHERE r_local = (n + 1) // 2) AS median_ltv_local,
    sum(gross_revenue_usd) AS gross_revenue_usd,
    sum(refund_revenue_usd) AS refund_revenue_usd,
    sum(net_revenue_usd) AS net_revenue_usd,
    avg(net_revenue_usd) AS average_ltv_usd,
    max(net_revenue_usd) FILTER (WHERE r_usd = (n + 1) // 2) AS median_ltv_usd
  FROM ranked GROUP BY first_purchase_month
)
SELECT *,
  orders::DOUBLE / nullif(cohort_size, 0) AS orders_per_customer,
  repeat_customers::DOUBLE / nullif(cohort_size, 0) AS repeat_customer_rate,
  gross_revenue_local / nullif(orders, 0) AS average_order_value_local,
  gross_revenue_usd / nullif(orders, 0) AS average_order_value_usd,
  refund_revenue_local / nullif(gross_revenue_local, 0) AS refund_share_local,
  refund_revenue_usd / nullif(gross_revenue_usd, 0) AS refund_share_usd
FROM g
