-- Daily purchase and refund rows with their deduplication group.
SELECT *,
  g_kind || '|' || u || '|' || coalesce(tid, '') || '|' || coalesce(CAST(g_ts AS VARCHAR), '') || '|'
    || coalesce(printf('%.10f', g_value), '') || '|' || coalesce(CAST(g_bundle AS VARCHAR), '') AS g_key
FROM (
  SELECT *,
    CASE WHEN g_kind <> 'purchase' THEN event_timestamp END AS g_ts,
    CASE WHEN g_kind = 'refund' THEN coalesce(ecommerce.refund_value_in_usd, ecommerce.refund_value, 0.0) END AS g_value,
    CASE WHEN g_kind NOT IN ('purchase', 'refund') THEN coalesce(event_bundle_sequence_id, -1) END AS g_bundle
  FROM (
    SELECT *,
      CASE WHEN event_name = 'purchase' AND tid IS NOT NULL THEN 'purchase'
           WHEN event_name = 'refund' AND tid IS NOT NULL THEN 'refund'
           ELSE 'other:' || event_name END AS g_kind
    FROM (
      SELECT *,
        nullif(regexp_replace(ecommerce.transaction_id,
          '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
          '', 'g'), '') AS tid,
        coalesce(user_id, user_pseudo_id, '__unknown_user__') AS u
      FROM export_events
      WHERE regexp_full_match(source_table, 'events_[0-9]{8}') AND event_name IN ('purchase', 'refund')
    )
  )
)
