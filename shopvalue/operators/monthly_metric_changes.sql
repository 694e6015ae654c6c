-- Changes against the previous calendar month and the same month a year earlier.
SELECT
  l.*,
  pm.metric_value AS previous_month_value,
  pm.is_complete_month AS previous_month_is_complete,
  py.metric_value AS previous_year_value,
  py.is_complete_month AS previous_year_is_complete,
  CASE WHEN l.is_complete_month AND coalesce(pm.is_complete_month, false)
       THEN l.metric_value - pm.metric_value END AS mom_absolute_change,
  CASE WHEN l.is_complete_month AND coalesce(pm.is_complete_month, false)
       THEN (l.metric_value - pm.metric_value) / nullif(abs(pm.metric_value), 0) END AS mom_change_pct,
  CASE WHEN l.is_complete_month AND coalesce(py.is_complete_month, false)
       THEN l.metric_value - py.metric_value END AS yoy_absolute_change,
  CASE WHEN l.is_complete_month AND coalesce(py.is_complete_month, false)
       THEN (l.metric_value - py.metric_value) / nullif(abs(py.metric_value), 0) END AS yoy_change_pct
FROM metric_long l
LEFT JOIN metric_long pm
  ON pm.metric_name = l.metric_name AND pm.month = CAST(l.month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN metric_long py
  ON py.metric_name = l.metric_name AND py.month = CAST(l.month - INTERVAL 12 MONTH AS DATE)
