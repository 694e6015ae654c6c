-- One-row value summary; quantile q is the net value at ascending rank ceil(q * customers).
WITH ranked AS (
  SELECT *,
    row_number() OVER (ORDER BY net_revenue_local) AS r_local,
    row_number() OVER (ORDER BY net_revenue_usd) AS r_usd,
    count(*) OVER () AS c
  FROM customer_summary
),
totals AS (
  SELECT
    count(*) AS customers,
    CAST(coalesce(sum(order_count), 0) AS BIGINT) AS orders,
    count(*) FILTER (WHERE repeat_customer) AS repeat_customers,
    count(*) FILTER (WHERE net_revenue_local < 0 OR net_revenue_usd < 0) AS negative_ltv_customers,
    min(first_purchase_date) AS first_purchase_date,
    max(analysis_end_date) AS analysis_end_date,
    sum(gross_revenue_local) AS gross_revenue_local,
    sum(refund_revenue_local) AS refund_revenue_local,
    sum(net_revenue_local) AS net_revenue_local,
    avg(net_revenue_local) AS average_ltv_local,
    max(net_revenue_local) FILTER (WHERE r_local = (50 * c + 99) // 100) AS median_ltv_local,
    max(net_revenue_local) FILTER (WHERE r_local = (75 * c + 99) // 100) AS p75_ltv_local,
    max(net_revenue_local) FILTER (WHERE r_local = (90 * c + 99) // 100) AS p90_ltv_local,
    max(net_revenue_local) FILTER (WHERE r_local = (95 * c + 99) // 100) AS p95_ltv_local,
    sum(gross_revenue_usd) AS gross_revenue_usd,
    sum(refund_revenue_usd) AS refund_revenue_usd,
    sum(net_revenue_usd) AS net_revenue_usd,
    avg(net_revenue_usd) AS average_ltv_usd,
    max(net_revenue_usd) FILTER (WHERE r_usd = (50 * c + 99) // 100) AS median_ltv_usd,
    max(net_revenue_usd) FILTER (WHERE r_usd = (75 * c + 99) // 100) AS p75_ltv_usd,
    max(net_revenue_usd) FILTER (WHERE r_usd = (90 * c + 99) // 100) AS p90_ltv_usd,
    max(net_revenue_usd) FILTER (WHERE r_usd = (95 * c + 99) // 100) AS p95_ltv_usd
  FROM ranked
)
SELECT *,
  repeat_customers::DOUBLE / nullif(customers, 0) AS repeat_customer_rate,
  orders::DOUBLE / nullif(customers, 0) AS orders_per_customer,
  gross_revenue_local / nullif(orders, 0) AS average_order_value_local,
  gross_revenue_usd / nullif(orders, 0) AS average_order_value_usd,
  refund_revenue_local / nullif(gross_revenue_local, 0) AS refund_share_local,
  refund_revenue_usd / nullif(gross_revenue_usd, 0) AS refund_share_usd
FROM totals
