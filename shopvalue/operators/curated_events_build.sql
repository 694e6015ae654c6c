-- Whole rows compared by GROUP BY ALL instead of by digest.
WITH named AS (
  SELECT *, right(source_table, 8) AS digits, regexp_full_match(source_table, 'events_[0-9]{8}') AS daily,
    regexp_full_match(source_table, 'events_intraday_[0-9]{8}') AS intraday
  FROM export_events
),
chosen AS (
  SELECT * FROM named n
  WHERE daily OR (intraday AND NOT EXISTS (SELECT 1 FROM named d WHERE d.daily AND d.digits = n.digits))
),
distinct_events AS (
  SELECT * EXCLUDE (source_table, digits, daily, intraday), count(*) AS source_rows, bool_or(daily) AS has_daily
  FROM chosen GROUP BY ALL
)
SELECT CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_day, count(*) AS events,
  CAST(sum(source_rows) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE NOT has_daily) AS intraday_events
FROM distinct_events GROUP BY event_day
