-- Customers ranked by table-basis net revenue, highest first, with ntile-sized buckets.
WITH valued AS (
  SELECT c.*, CASE WHEN b.metric_basis = 'local' THEN c.net_revenue_local ELSE c.net_revenue_usd END AS v
  FROM customer_summary c, table_basis b
)
SELECT *,
  CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, user_id) AS BIGINT) AS value_rank,
  CAST(ntile(10) OVER (ORDER BY v DESC NULLS LAST, user_id) AS BIGINT) AS ltv_decile,
  CAST(ntile(100) OVER (ORDER BY v DESC NULLS LAST, user_id) AS BIGINT) AS ltv_percentile
FROM valued
