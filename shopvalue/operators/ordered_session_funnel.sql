-- Sessions that took the funnel's steps in order, one join for each step.
WITH s0 AS (
  SELECT session_key, CAST(date_trunc('month', min(event_day)) AS DATE) AS month,
    min(event_timestamp) FILTER (WHERE event_name = 'view_item') AS t1
  FROM session_frame WHERE session_key IS NOT NULL GROUP BY session_key
),
s2 AS (
  SELECT s.session_key, any_value(s.month) AS month, any_value(s.t1) AS t1, min(e.event_timestamp) AS t2
  FROM s0 s LEFT JOIN session_frame e
    ON e.session_key = s.session_key AND e.event_name = 'add_to_cart' AND e.event_timestamp >= s.t1
  GROUP BY s.session_key
),
s3 AS (
  SELECT s.session_key, any_value(s.month) AS month, any_value(s.t1) AS t1, any_value(s.t2) AS t2, min(e.event_timestamp) AS t3
  FROM s2 s LEFT JOIN session_frame e
    ON e.session_key = s.session_key AND e.event_name = 'begin_checkout' AND e.event_timestamp >= s.t2
  GROUP BY s.session_key
),
s4 AS (
  SELECT s.session_key, any_value(s.month) AS month, any_value(s.t1) AS t1, any_value(s.t2) AS t2, any_value(s.t3) AS t3,
    min(e.event_timestamp) AS t4
  FROM s3 s LEFT JOIN session_frame e
    ON e.session_key = s.session_key AND e.event_name = 'purchase' AND e.event_timestamp >= s.t3
  GROUP BY s.session_key
),
steps AS (
  SELECT month, 1 AS step_number, 'view_item' AS step_name, count(*) AS month_sessions, count(t1) AS sessions,
    count(*) AS previous, NULL AS average_seconds_from_previous FROM s4 GROUP BY month
  UNION ALL SELECT month, 2, 'add_to_cart', count(*), count(t2), count(t1), avg((t2 - t1) / 1e6) FROM s4 GROUP BY month
  UNION ALL SELECT month, 3, 'begin_checkout', count(*), count(t3), count(t2), avg((t3 - t2) / 1e6) FROM s4 GROUP BY month
  UNION ALL SELECT month, 4, 'purchase', count(*), count(t4), count(t3), avg((t4 - t3) / 1e6) FROM s4 GROUP BY month
)
SELECT month, step_number, step_name, month_sessions, sessions,
  CAST(sessions AS DOUBLE) / nullif(previous, 0) AS rate_from_previous, average_seconds_from_previous
FROM steps
