-- First-purchase cohorts at equal age, from month 0 to the latest month of the base.
WITH per_month AS (
  SELECT user_id, CAST(date_trunc('month', event_date) AS DATE) AS month,
    sum(purchase_event) AS orders,
    sum(net_revenue_local) AS net_revenue_local,
    sum(net_revenue_usd) AS net_revenue_usd
  FROM transaction_base
  WHERE user_id IS NOT NULL AND event_date IS NOT NULL
  GROUP BY 1, 2
),
firsts AS (
  SELECT user_id, min(month) FILTER (WHERE orders > 0) AS cohort_month
  FROM per_month GROUP BY user_id
),
customers AS (
  SELECT f.user_id, f.cohort_month,
    min(p.month) FILTER (WHERE p.orders > 0 AND p.month > f.cohort_month) AS return_month
  FROM firsts f JOIN per_month p USING (user_id)
  WHERE f.cohort_month IS NOT NULL
  GROUP BY f.user_id, f.cohort_month
),
latest AS (SELECT CAST(date_trunc('month', max(event_date)) AS DATE) AS latest FROM transaction_base),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM customers GROUP BY cohort_month),
grid AS (
  SELECT s.cohort_month, s.cohort_customers, a.age, l.latest
  FROM sizes s, latest l,
    range(0, date_diff('month', s.cohort_month, l.latest) + 1) AS a(age)
),
at_age AS (
  SELECT c.cohort_month, greatest(date_diff('month', c.cohort_month, p.month), 0) AS age,
    count(*) FILTER (WHERE p.orders > 0) AS active_customers,
    sum(p.net_revenue_local) AS net_revenue_local,
    sum(p.net_revenue_usd) AS net_revenue_usd
  FROM customers c JOIN per_month p USING (user_id)
  GROUP BY 1, 2
),
curve AS (
  SELECT g.cohort_month, g.age, g.cohort_customers, g.latest,
    coalesce(a.active_customers, 0) AS active_customers,
    coalesce(a.net_revenue_local, 0.0) AS net_revenue_local,
    coalesce(a.net_revenue_usd, 0.0) AS net_revenue_usd,
    (SELECT count(*) FROM customers c
      WHERE c.cohort_month = g.cohort_month
        AND date_diff('month', c.cohort_month, c.return_month) <= g.age) AS returned_customers
  FROM grid g LEFT JOIN at_age a USING (cohort_month, age)
),
running AS (
  SELECT *,
    sum(net_revenue_local) OVER w AS cumulative_net_revenue_local,
    sum(net_revenue_usd) OVER w AS cumulative_net_revenue_usd
  FROM curve
  WINDOW w AS (PARTITION BY cohort_month ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT
  cohort_month,
  CAST(age AS INTEGER) AS months_since_first_purchase,
  CAST(cohort_month + to_months(CAST(age AS INTEGER)) AS DATE) AS calendar_month,
  CAST(cohort_customers AS BIGINT) AS cohort_customers,
  CAST(active_customers AS BIGINT) AS active_customers,
  active_customers::DOUBLE / nullif(cohort_customers, 0) AS active_customer_rate,
  CAST(returned_customers AS BIGINT) AS returned_customers,
  returned_customers::DOUBLE / nullif(cohort_customers, 0) AS return_rate,
  net_revenue_local, net_revenue_usd,
  cumulative_net_revenue_local, cumulative_net_revenue_usd,
  cumulative_net_revenue_local / nullif(cohort_customers, 0) AS cumulative_value_per_customer_local,
  cumulative_net_revenue_usd / nullif(cohort_customers, 0) AS cumulative_value_per_customer_usd,
  CAST(cohort_month + to_months(CAST(age AS INTEGER)) AS DATE) = latest AS is_latest_month
FROM running
