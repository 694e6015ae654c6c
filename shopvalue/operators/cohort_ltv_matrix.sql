-- Per cohort: value per customer and return rate at fixed ages, on the table basis,
-- shown only for ages whose calendar month is before the latest month of the base.
SELECT
  c.cohort_month, c.cohort_customers, b.metric_basis, b.currency,
  CAST(max(c.months_since_first_purchase) FILTER (WHERE NOT c.is_latest_month) AS INTEGER) AS observed_months,
  max(CASE WHEN b.metric_basis = 'local' THEN c.cumulative_value_per_customer_local ELSE c.cumulative_value_per_customer_usd END)
    FILTER (WHERE c.months_since_first_purchase = 0 AND NOT c.is_latest_month) AS ltv_m0,
  max(CASE WHEN b.metric_basis = 'local' THEN c.cumulative_value_per_customer_local ELSE c.cumulative_value_per_customer_usd END)
    FILTER (WHERE c.months_since_first_purchase = 1 AND NOT c.is_latest_month) AS ltv_m1,
  max(CASE WHEN b.metric_basis = 'local' THEN c.cumulative_value_per_customer_local ELSE c.cumulative_value_per_customer_usd END)
    FILTER (WHERE c.months_since_first_purchase = 2 AND NOT c.is_latest_month) AS ltv_m2,
  max(CASE WHEN b.metric_basis = 'local' THEN c.cumulative_value_per_customer_local ELSE c.cumulative_value_per_customer_usd END)
    FILTER (WHERE c.months_since_first_purchase = 3 AND NOT c.is_latest_month) AS ltv_m3,
  max(CASE WHEN b.metric_basis = 'local' THEN c.cumulative_value_per_customer_local ELSE c.cumulative_value_per_customer_usd END)
    FILTER (WHERE c.months_since_first_purchase = 6 AND NOT c.is_latest_month) AS ltv_m6,
  max(CASE WHEN b.metric_basis = 'local' THEN c.cumulative_value_per_customer_local ELSE c.cumulative_value_per_customer_usd END)
    FILTER (WHERE c.months_since_first_purchase = 12 AND NOT c.is_latest_month) AS ltv_m12,
  max(c.return_rate) FILTER (WHERE c.months_since_first_purchase = 1 AND NOT c.is_latest_month) AS return_rate_m1,
  max(c.return_rate) FILTER (WHERE c.months_since_first_purchase = 2 AND NOT c.is_latest_month) AS return_rate_m2,
  max(c.return_rate) FILTER (WHERE c.months_since_first_purchase = 3 AND NOT c.is_latest_month) AS return_rate_m3,
  max(c.return_rate) FILTER (WHERE c.months_since_first_purchase = 6 AND NOT c.is_latest_month) AS return_rate_m6,
  max(c.return_rate) FILTER (WHERE c.months_since_first_purchase = 12 AND NOT c.is_latest_month) AS return_rate_m12
FROM cohort_retention_curve c, table_basis b
GROUP BY c.cohort_month, c.cohort_customers, b.metric_basis, b.currency
