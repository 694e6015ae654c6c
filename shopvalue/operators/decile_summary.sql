-- Ten value deciles with shares and cumulative shares.
WITH g AS (
  SELECT
    ltv_decile,
    count(*) AS customers,
    CAST(sum(order_count) AS BIGINT) AS orders,
    sum(net_revenue_local) AS net_revenue_local,
    avg(net_revenue_local) AS average_ltv_local,
    min(net_revenue_local) AS minimum_ltv_local,
    max(net_revenue_local) AS maximum_ltv_local,
    sum(net_revenue_usd) AS net_revenue_usd,
    avg(net_revenue_usd) AS average_ltv_usd,
    min(net_revenue_usd) AS minimum_ltv_usd,
    max(net_revenue_usd) AS maximum_ltv_usd,
    sum(greatest(net_revenue_local, 0.0)) AS positive_net_revenue_local,
    sum(greatest(net_revenue_usd, 0.0)) AS positive_net_revenue_usd,
    (count(*) FILTER (WHERE repeat_customer))::DOUBLE / count(*) AS repeat_customer_rate
  FROM ranked_customers GROUP BY ltv_decile
)
SELECT *,
  customers::DOUBLE / nullif(sum(customers) OVER (), 0) AS customer_share,
  positive_net_revenue_local / nullif(sum(positive_net_revenue_local) OVER (), 0) AS positive_revenue_share_local,
  positive_net_revenue_usd / nullif(sum(positive_net_revenue_usd) OVER (), 0) AS positive_revenue_share_usd,
  (sum(customers) OVER (ORDER BY ltv_decile))::DOUBLE / nullif(sum(customers) OVER (), 0) AS cumulative_customer_share,
  sum(positive_net_revenue_local) OVER (ORDER BY ltv_decile) / nullif(sum(positive_net_revenue_local) OVER (), 0) AS cumulative_positive_revenue_share_local,
  sum(positive_net_revenue_usd) OVER (ORDER BY ltv_decile) / nullif(sum(positive_net_revenue_usd) OVER (), 0) AS cumulative_positive_revenue_share_usd
FROM g
