-- Every month deduplicated on its own, over the rows that had arrived by its last day.
WITH arriving AS (
  SELECT *, CAST(try_strptime(right(source_table, 8), '%Y%m%d') AS DATE) AS arrived,
    nullif(regexp_replace(ecommerce.transaction_id,
      '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
      '', 'g'), '') AS tid
  FROM session_frame
),
months AS (SELECT month AS closed_month, last_day(month) AS closed FROM session_frame GROUP BY month),
ranked AS (
  SELECT closed_month, month, event_name, ecommerce,
    row_number() OVER (
      PARTITION BY closed_month, event_name, coalesce(analytics_user_key, '__unknown__'), tid,
        CASE WHEN event_name = 'refund' OR tid IS NULL THEN event_timestamp END,
        CASE WHEN event_name = 'refund' AND tid IS NOT NULL THEN coalesce(ecommerce.refund_value_in_usd, ecommerce.refund_value, 0.0) END,
        CASE WHEN tid IS NULL THEN coalesce(event_bundle_sequence_id, -1) END
      ORDER BY coalesce(event_server_timestamp_offset, 0) DESC, event_timestamp DESC,
        coalesce(event_bundle_sequence_id, -1) DESC, event_date DESC NULLS LAST,
        ecommerce.purchase_revenue DESC NULLS LAST, ecommerce.purchase_revenue_in_usd DESC NULLS LAST,
        ecommerce.refund_value DESC NULLS LAST, ecommerce.refund_value_in_usd DESC NULLS LAST
    ) AS rn
  FROM arriving JOIN months ON arrived <= closed
  WHERE event_name IN ('purchase', 'refund')
),
at_close AS (
  SELECT month, count(*) FILTER (WHERE event_name = 'purchase') AS orders, count(*) FILTER (WHERE event_name = 'refund') AS refunds,
    sum(CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue_in_usd, 0)
             ELSE -coalesce(ecommerce.refund_value_in_usd, 0) END) AS net
  FROM ranked WHERE rn = 1 AND month = closed_month GROUP BY month
)
SELECT t.month,
  (SELECT count(*) FROM arriving a WHERE a.month = t.month AND a.arrived <= last_day(t.month)) AS events_at_close,
  t.events AS events_now,
  coalesce(c.orders, 0) AS orders_at_close, coalesce(m.orders, 0) AS orders_now,
  coalesce(c.refunds, 0) AS refund_events_at_close, coalesce(m.refund_events, 0) AS refund_events_now,
  coalesce(c.net, 0) AS net_revenue_usd_at_close, coalesce(m.net_revenue_usd, 0) AS net_revenue_usd_now
FROM monthly_traffic t LEFT JOIN monthly_commerce m ON m.month = t.month LEFT JOIN at_close c ON c.month = t.month
