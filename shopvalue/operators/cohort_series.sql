SELECT
  c.cohort_month, strftime(c.cohort_month, '%Y-%m') AS label, c.cohort_size,
  CASE WHEN b.report_basis = 'local' THEN c.average_ltv_local ELSE c.average_ltv_usd END AS average_ltv,
  CASE WHEN b.report_basis = 'local' THEN c.median_ltv_local ELSE c.median_ltv_usd END AS median_ltv
FROM cohort_summary c, report_basis b
