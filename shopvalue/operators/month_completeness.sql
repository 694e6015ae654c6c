SELECT
  month,
  min(event_day) AS observed_start_date,
  max(event_day) AS observed_end_date,
  count(DISTINCT event_day) AS observed_event_days,
  CAST(day(last_day(month)) AS BIGINT) AS days_in_month,
  day(last_day(month)) - count(DISTINCT event_day) AS missing_days,
  count(DISTINCT event_day) = day(last_day(month)) AND min(event_day) = month
    AND max(event_day) = last_day(month) AS is_complete_month
FROM session_frame
GROUP BY month
