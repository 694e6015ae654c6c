-- Deduplicated purchases and refunds of the daily shards (DuckDB dialect).
WITH commerce AS (
  SELECT
    *,
    nullif(regexp_replace(ecommerce.transaction_id,
      '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
      '', 'g'), '') AS tid,
    list_filter(event_params, lambda p: p.key = 'currency')[1].value AS cv,
    coalesce(user_id, user_pseudo_id, '__unknown_user__') AS u
  FROM export_events
  WHERE regexp_full_match(source_table, 'events_[0-9]{8}')
    AND event_name IN ('purchase', 'refund')
),
keyed AS (
  SELECT
    *,
    coalesce(cv.string_value, CAST(cv.int_value AS VARCHAR), CAST(cv.double_value AS VARCHAR)) AS currency_text,
    CASE WHEN event_name = 'purchase' AND tid IS NOT NULL THEN 'purchase'
         WHEN event_name = 'refund' AND tid IS NOT NULL THEN 'refund'
         ELSE 'other:' || event_name END AS g_kind
  FROM commerce
),
grouped AS (
  SELECT
    *,
    CASE WHEN g_kind IN ('purchase', 'refund') THEN tid END AS g_id,
    CASE WHEN g_kind <> 'purchase' THEN event_timestamp END AS g_ts,
    CASE WHEN g_kind = 'refund'
         THEN coalesce(ecommerce.refund_value_in_usd, ecommerce.refund_value, 0.0) END AS g_value,
    CASE WHEN g_kind NOT IN ('purchase', 'refund')
         THEN coalesce(event_bundle_sequence_id, -1) END AS g_bundle
  FROM keyed
),
ranked AS (
  SELECT
    *,
    row_number() OVER (
      PARTITION BY g_kind, u, g_id, g_ts, g_value, g_bundle
      ORDER BY coalesce(event_server_timestamp_offset, 0) DESC,
               event_timestamp DESC,
               coalesce(event_bundle_sequence_id, -1) DESC,
               event_date DESC NULLS LAST,
               ecommerce.purchase_revenue DESC NULLS LAST,
               ecommerce.purchase_revenue_in_usd DESC NULLS LAST,
               ecommerce.refund_value DESC NULLS LAST,
               ecommerce.refund_value_in_usd DESC NULLS LAST,
               ecommerce.total_item_quantity DESC NULLS LAST,
               currency_text DESC NULLS LAST,
               user_id DESC NULLS LAST,
               user_pseudo_id DESC NULLS LAST,
               source_table DESC NULLS LAST
    ) AS rn
  FROM grouped
),
kept AS (
  SELECT * FROM ranked WHERE rn = 1
)
SELECT
  user_id,
  user_pseudo_id,
  event_name,
  CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
  make_timestamp(event_timestamp) AS event_timestamp,
  tid AS source_transaction_id,
  CASE
    WHEN g_kind = 'purchase' THEN concat_ws('|', 'purchase',
      replace(replace(u, '\', '\\'), '|', '\|'), replace(replace(g_id, '\', '\\'), '|', '\|'))
    WHEN g_kind = 'refund' THEN concat_ws('|', 'refund',
      replace(replace(u, '\', '\\'), '|', '\|'), replace(replace(g_id, '\', '\\'), '|', '\|'),
      CAST(g_ts AS VARCHAR), printf('%.10f', g_value))
    ELSE concat_ws('|', replace(replace(event_name, '\', '\\'), '|', '\|'),
      replace(replace(u, '\', '\\'), '|', '\|'), CAST(g_ts AS VARCHAR), CAST(g_bundle AS VARCHAR))
  END AS transaction_event_key,
  currency_text AS currency,
  user_id IS NOT NULL AS analysis_eligible,
  tid IS NULL AS transaction_id_missing,
  CAST(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END AS BIGINT) AS purchase_event,
  CAST(CASE WHEN event_name = 'refund' THEN 1 ELSE 0 END AS BIGINT) AS refund_event,
  CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue, 0.0) ELSE 0.0 END AS gross_revenue_local,
  CASE WHEN event_name = 'refund' THEN coalesce(ecommerce.refund_value, 0.0) ELSE 0.0 END AS refund_revenue_local,
  CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue, 0.0) ELSE 0.0 END
    - CASE WHEN event_name = 'refund' THEN coalesce(ecommerce.refund_value, 0.0) ELSE 0.0 END AS net_revenue_local,
  CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue_in_usd, 0.0) ELSE 0.0 END AS gross_revenue_usd,
  CASE WHEN event_name = 'refund' THEN coalesce(ecommerce.refund_value_in_usd, 0.0) ELSE 0.0 END AS refund_revenue_usd,
  CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue_in_usd, 0.0) ELSE 0.0 END
    - CASE WHEN event_name = 'refund' THEN coalesce(ecommerce.refund_value_in_usd, 0.0) ELSE 0.0 END AS net_revenue_usd,
  CASE WHEN event_name = 'purchase' THEN ecommerce.purchase_revenue IS NOT NULL
       ELSE ecommerce.refund_value IS NOT NULL END AS local_value_present,
  CASE WHEN event_name = 'purchase' THEN ecommerce.purchase_revenue_in_usd IS NOT NULL
       ELSE ecommerce.refund_value_in_usd IS NOT NULL END AS usd_value_present,
  CASE WHEN event_name = 'purchase'
       THEN ecommerce.purchase_revenue IS NOT NULL OR ecommerce.purchase_revenue_in_usd IS NOT NULL
       ELSE ecommerce.refund_value IS NOT NULL OR ecommerce.refund_value_in_usd IS NOT NULL END AS revenue_value_present
FROM kept
