-- Net value on the table basis at rank ceil(q / 100 * customers), q = 1..99.
WITH valued AS (
  SELECT CASE WHEN b.metric_basis = 'local' THEN c.net_revenue_local ELSE c.net_revenue_usd END AS v
  FROM customer_summary c, table_basis b
),
ranked AS (
  SELECT v, row_number() OVER (ORDER BY v) AS r, count(*) OVER () AS n FROM valued WHERE v IS NOT NULL
)
SELECT CAST(q.q AS BIGINT) AS q_percent, r.v AS net_value
FROM range(1, 100) AS q(q) JOIN ranked r ON r.r = (q.q * r.n + 99) // 100
