SELECT CAST(0 AS BIGINT) AS point, 0.0 AS customer_share, 0.0 AS revenue_share
UNION ALL
SELECT CAST(p.ltv_percentile AS BIGINT), p.cumulative_customer_share,
       coalesce(CASE WHEN b.report_basis = 'local' THEN p.cumulative_positive_revenue_share_local
                     ELSE p.cumulative_positive_revenue_share_usd END, 0.0)
FROM percentile_distribution p, report_basis b
