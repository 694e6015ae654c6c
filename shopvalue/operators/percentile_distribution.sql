-- 100 value groups with cumulative shares.
WITH g AS (
  SELECT
    ltv_percentile,
    count(*) AS customers,
    sum(greatest(net_revenue_local, 0.0)) AS positive_net_revenue_local,
    sum(greatest(net_revenue_usd, 0.0)) AS positive_net_revenue_usd,
    avg(net_revenue_local) AS average_ltv_local,
    avg(net_revenue_usd) AS average_ltv_usd
  FROM ranked_customers GROUP BY ltv_percentile
)
SELECT *,
  (sum(customers) OVER (ORDER BY ltv_percentile))::DOUBLE / nullif(sum(customers) OVER (), 0) AS cumulative_customer_share,
  sum(positive_net_revenue_local) OVER (ORDER BY ltv_percentile) / nullif(sum(positive_net_revenue_local) OVER (), 0) AS cumulative_positive_revenue_share_local,
  sum(positive_net_revenue_usd) OVER (ORDER BY ltv_percentile) / nullif(sum(positive_net_revenue_usd) OVER (), 0) AS cumulative_positive_revenue_share_usd
FROM g
