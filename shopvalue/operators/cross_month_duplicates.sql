WITH p AS (
  SELECT *, coalesce(analytics_user_key, '__unknown__') AS user_key,
    nullif(regexp_replace(ecommerce.transaction_id,
      '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
      '', 'g'), '') AS source_transaction_id
  FROM session_frame WHERE event_name = 'purchase'
)
SELECT user_key, source_transaction_id,
  arg_max(month, (coalesce(event_server_timestamp_offset, 0), event_timestamp, coalesce(event_bundle_sequence_id, -1))) AS kept_month,
  min(month) AS first_month, max(month) AS last_month, count(*) AS rows
FROM p WHERE source_transaction_id IS NOT NULL
GROUP BY user_key, source_transaction_id
HAVING min(month) <> max(month)
