SELECT
  CAST(d.ltv_decile AS BIGINT) AS ltv_decile, 'D' || CAST(d.ltv_decile AS VARCHAR) AS label,
  d.customers, d.orders,
  CASE WHEN b.report_basis = 'local' THEN d.net_revenue_local ELSE d.net_revenue_usd END AS net_revenue,
  CASE WHEN b.report_basis = 'local' THEN d.average_ltv_local ELSE d.average_ltv_usd END AS average_ltv,
  coalesce(CASE WHEN b.report_basis = 'local' THEN d.positive_revenue_share_local
                ELSE d.positive_revenue_share_usd END, 0.0) AS positive_revenue_share,
  d.repeat_customer_rate
FROM decile_summary d, report_basis b
