-- Plain distinct counts over each day's periods.
WITH active AS (
  SELECT DISTINCT event_day, analytics_user_key AS u FROM session_frame WHERE active_event AND analytics_user_key IS NOT NULL
),
days AS (SELECT DISTINCT event_day FROM active)
SELECT d.event_day,
  count(DISTINCT a.u) FILTER (WHERE a.event_day = d.event_day) AS active_1d,
  count(DISTINCT a.u) FILTER (WHERE a.event_day > d.event_day - 7) AS active_7d,
  count(DISTINCT a.u) FILTER (WHERE a.event_day > d.event_day - 28) AS active_28d,
  count(DISTINCT a.u) FILTER (WHERE a.event_day > d.event_day - 28 AND EXISTS (
    SELECT 1 FROM active b WHERE b.u = a.u AND b.event_day BETWEEN d.event_day - 55 AND d.event_day - 28)) AS returning_28d
FROM days d JOIN active a ON a.event_day BETWEEN d.event_day - 55 AND d.event_day
GROUP BY d.event_day
