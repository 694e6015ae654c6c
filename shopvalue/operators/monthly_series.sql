SELECT
  m.month,
  CASE WHEN b.report_basis = 'local' THEN m.net_revenue_local ELSE m.net_revenue_usd END AS net_revenue,
  CASE WHEN b.report_basis = 'local' THEN m.ecommerce_arpu_local ELSE m.ecommerce_arpu_usd END AS ecommerce_arpu,
  CASE WHEN b.report_basis = 'local' THEN m.ecommerce_arppu_local ELSE m.ecommerce_arppu_usd END AS ecommerce_arppu,
  CASE WHEN b.report_basis = 'local' THEN m.average_order_value_local ELSE m.average_order_value_usd END AS average_order_value,
  CASE WHEN b.report_basis = 'local' THEN m.revenue_per_session_local ELSE m.revenue_per_session_usd END AS revenue_per_session,
  m.purchase_session_rate * 100 AS purchase_session_rate_pct,
  m.repeat_purchaser_rate * 100 AS repeat_purchaser_rate_pct
FROM monthly_metrics m, report_basis b
WHERE m.is_complete_month OR NOT (SELECT coalesce(bool_or(is_complete_month), false) FROM monthly_metrics)
