-- The 65-column monthly KPI table.
SELECT f.*,
  a.* EXCLUDE (month), c.* EXCLUDE (month), r.* EXCLUDE (month)
FROM monthly_facts f
JOIN monthly_audience_rates a USING (month)
JOIN monthly_commerce_rates c USING (month)
JOIN monthly_revenue_rates r USING (month)
