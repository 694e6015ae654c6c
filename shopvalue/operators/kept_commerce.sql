-- Deduplicated purchases and refunds keyed by the prefixed user key.
WITH c AS (
  SELECT *,
    nullif(regexp_replace(ecommerce.transaction_id,
      '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
      '', 'g'), '') AS tid,
    coalesce(analytics_user_key, '__unknown__') AS k,
    list_filter(event_params, lambda p: p.key = 'currency')[1].value AS cv
  FROM session_frame
  WHERE event_name IN ('purchase', 'refund')
),
g AS (
  SELECT *,
    coalesce(cv.string_value, CAST(cv.int_value AS VARCHAR), CAST(cv.double_value AS VARCHAR)) AS currency_text,
    CASE WHEN event_name = 'purchase' AND tid IS NOT NULL THEN 'purchase'
         WHEN event_name = 'refund' AND tid IS NOT NULL THEN 'refund'
         ELSE 'other:' || event_name END AS g_kind
  FROM c
),
ranked AS (
  SELECT *,
    row_number() OVER (
      PARTITION BY g_kind, k,
        CASE WHEN g_kind IN ('purchase', 'refund') THEN tid END,
        CASE WHEN g_kind <> 'purchase' THEN event_timestamp END,
        CASE WHEN g_kind = 'refund' THEN coalesce(ecommerce.refund_value_in_usd, ecommerce.refund_value, 0.0) END,
        CASE WHEN g_kind NOT IN ('purchase', 'refund') THEN coalesce(event_bundle_sequence_id, -1) END
      ORDER BY coalesce(event_server_timestamp_offset, 0) DESC, event_timestamp DESC,
               coalesce(event_bundle_sequence_id, -1) DESC, event_date DESC NULLS LAST,
               ecommerce.purchase_revenue DESC NULLS LAST, ecommerce.purchase_revenue_in_usd DESC NULLS LAST,
               ecommerce.refund_value DESC NULLS LAST, ecommerce.refund_value_in_usd DESC NULLS LAST,
               ecommerce.total_item_quantity DESC NULLS LAST, currency_text DESC NULLS LAST,
               user_id DESC NULLS LAST, user_pseudo_id DESC NULLS LAST, source_table DESC NULLS LAST
    ) AS rn
  FROM g
)
SELECT * FROM ranked WHERE rn = 1
