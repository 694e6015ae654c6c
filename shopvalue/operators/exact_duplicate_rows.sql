SELECT source_table, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
  CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT source_table, count(*) AS n FROM export_events GROUP BY event_date, event_timestamp, event_name, event_params, user_id, user_pseudo_id, is_active_user, event_bundle_sequence_id, event_server_timestamp_offset, platform, ecommerce, source_table)
GROUP BY source_table
