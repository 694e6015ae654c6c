-- First orders by window functions over the deduplicated rows, referrers by a join with all session events.
WITH kept AS (
  SELECT *, user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_key
  FROM (
    SELECT *, row_number() OVER (PARTITION BY g_key ORDER BY coalesce(event_server_timestamp_offset, 0) DESC,
      event_timestamp DESC, coalesce(event_bundle_sequence_id, -1) DESC, event_date DESC NULLS LAST,
      ecommerce.purchase_revenue DESC NULLS LAST, ecommerce.purchase_revenue_in_usd DESC NULLS LAST,
      ecommerce.refund_value DESC NULLS LAST, ecommerce.refund_value_in_usd DESC NULLS LAST,
      ecommerce.total_item_quantity DESC NULLS LAST, user_id DESC NULLS LAST, user_pseudo_id DESC NULLS LAST) AS rn
    FROM commerce_groups
  ) WHERE rn = 1 AND event_name = 'purchase' AND user_id IS NOT NULL
),
first_orders AS (
  SELECT user_id, session_key FROM kept
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp, session_key NULLS LAST) = 1
),
referrers AS (
  SELECT session_key, event_timestamp,
    nullif(lower(regexp_extract(list_filter(event_params, lambda p: p.key = 'page_referrer')[1].value.string_value, '(?s)^.*?://([^/?#]*)', 1)), '') AS host
  FROM session_frame
),
sources AS (
  SELECT f.user_id, r.host AS source
  FROM first_orders f LEFT JOIN referrers r ON r.session_key = f.session_key AND r.host IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY f.user_id ORDER BY r.event_timestamp, r.host) = 1
)
SELECT source, count(*) AS customers, count(*) FILTER (WHERE repeat_customer) AS repeat_customers,
  CAST(sum(order_count) AS BIGINT) AS orders, sum(net_revenue_local) AS net_revenue_local,
  sum(net_revenue_usd) AS net_revenue_usd, sum(net_revenue_usd) / count(*) AS average_value_usd
FROM customer_summary JOIN sources USING (user_id)
GROUP BY source
