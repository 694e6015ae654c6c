WITH names(event_name) AS (VALUES ('purchase'), ('refund')),
issues(issue) AS (VALUES ('missing_local'), ('missing_usd'), ('negative_local'), ('negative_usd'),
                         ('missing_transaction_id'), ('missing_user_id')),
flagged AS (
  SELECT event_name,
    unnest([
      CASE WHEN NOT local_value_present THEN 'missing_local' END,
      CASE WHEN NOT usd_value_present THEN 'missing_usd' END,
      CASE WHEN (CASE WHEN event_name = 'purchase' THEN gross_revenue_local ELSE refund_revenue_local END) < 0 THEN 'negative_local' END,
      CASE WHEN (CASE WHEN event_name = 'purchase' THEN gross_revenue_usd ELSE refund_revenue_usd END) < 0 THEN 'negative_usd' END,
      CASE WHEN transaction_id_missing THEN 'missing_transaction_id' END,
      CASE WHEN user_id IS NULL THEN 'missing_user_id' END]) AS issue
  FROM transaction_base
)
SELECT n.event_name, i.issue, count(f.issue) AS rows
FROM names n CROSS JOIN issues i
LEFT JOIN flagged f ON f.event_name = n.event_name AND f.issue = i.issue
GROUP BY n.event_name, i.issue
