WITH d AS (
  SELECT event_name,
    CAST(try_strptime(right(source_table, 8), '%Y%m%d') AS DATE) AS shard_day,
    CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_day
  FROM export_events WHERE regexp_full_match(source_table, 'events_[0-9]{8}')
)
SELECT CAST(date_diff('day', event_day, shard_day) AS BIGINT) AS lag_days, count(*) AS rows,
  count(*) FILTER (WHERE event_name IN ('purchase', 'refund')) AS commerce_rows,
  count(DISTINCT event_day) AS distinct_event_days
FROM d WHERE event_day IS NOT NULL AND shard_day IS NOT NULL AND event_day <> shard_day
GROUP BY 1
