WITH d AS (
  SELECT CAST(try_strptime(right(source_table, 8), '%Y%m%d') AS DATE) AS shard_day,
         CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_day
  FROM export_events WHERE regexp_full_match(source_table, 'events_[0-9]{8}')
),
listed AS (
  SELECT DISTINCT CAST(try_strptime(right(table_name, 8), '%Y%m%d') AS DATE) AS day
  FROM shard_catalog WHERE regexp_full_match(table_name, 'events_[0-9]{8}')
),
bounds AS (
  SELECT min(day) AS lo, max(day) AS hi FROM (
    SELECT day FROM listed WHERE day IS NOT NULL UNION ALL SELECT event_day FROM d WHERE event_day IS NOT NULL)
),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds WHERE lo IS NOT NULL)
SELECT days.day,
  days.day IN (SELECT day FROM listed WHERE day IS NOT NULL) AS daily_shard_listed,
  (SELECT count(*) FROM d WHERE d.shard_day = days.day) AS shard_rows,
  (SELECT count(*) FROM d WHERE d.event_day = days.day) AS event_rows,
  (SELECT count(*) FROM d WHERE d.shard_day = days.day AND d.event_day < days.day) AS late_rows
FROM days
