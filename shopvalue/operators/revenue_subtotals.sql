-- All eight groupings in one statement with plain distinct counts.
SELECT month, platform, currency_text AS currency,
  grouping(month) = 1 AS all_months, grouping(platform) = 1 AS all_platforms, grouping(currency_text) = 1 AS all_currencies,
  count(*) FILTER (WHERE event_name = 'purchase') AS orders,
  count(*) FILTER (WHERE event_name = 'refund') AS refund_events,
  count(DISTINCT analytics_user_key) FILTER (WHERE event_name = 'purchase') AS purchasers,
  CASE WHEN grouping(currency_text) = 0 THEN sum(gl) END AS gross_revenue_local,
  CASE WHEN grouping(currency_text) = 0 THEN sum(rl) END AS refund_revenue_local,
  CASE WHEN grouping(currency_text) = 0 THEN sum(gl) - sum(rl) END AS net_revenue_local,
  sum(gu) AS gross_revenue_usd, sum(ru) AS refund_revenue_usd, sum(gu) - sum(ru) AS net_revenue_usd
FROM (
  SELECT *,
    CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue, 0) ELSE 0 END AS gl,
    CASE WHEN event_name = 'refund' THEN coalesce(ecommerce.refund_value, 0) ELSE 0 END AS rl,
    CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue_in_usd, 0) ELSE 0 END AS gu,
    CASE WHEN event_name = 'refund' THEN coalesce(ecommerce.refund_value_in_usd, 0) ELSE 0 END AS ru
  FROM kept_commerce
)
GROUP BY CUBE (month, platform, currency_text)
HAVING count(*) > 0
