-- Traffic months with commerce counts joined, 0 where a month has none.
SELECT
  t.*,
  coalesce(c.orders, 0) AS orders, coalesce(c.refund_events, 0) AS refund_events,
  coalesce(c.purchasers, 0) AS purchasers, coalesce(c.identified_purchasers, 0) AS identified_purchasers,
  coalesce(r.repeat_purchasers, 0) AS repeat_purchasers, coalesce(n.new_purchasers, 0) AS new_purchasers,
  coalesce(c.items_purchased, 0.0) AS items_purchased,
  coalesce(c.gross_revenue_local, 0.0) AS gross_revenue_local,
  coalesce(c.refund_revenue_local, 0.0) AS refund_revenue_local,
  coalesce(c.net_revenue_local, 0.0) AS net_revenue_local,
  coalesce(c.gross_revenue_usd, 0.0) AS gross_revenue_usd,
  coalesce(c.refund_revenue_usd, 0.0) AS refund_revenue_usd,
  coalesce(c.net_revenue_usd, 0.0) AS net_revenue_usd
FROM monthly_traffic t
LEFT JOIN monthly_commerce c USING (month)
LEFT JOIN repeat_purchasers r USING (month)
LEFT JOIN new_purchasers n USING (month)
