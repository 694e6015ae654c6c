-- Daily events of each platform and name against the middle of the 28 days before.
WITH counts AS (
  SELECT event_day, platform, event_name, count(*) AS events FROM session_frame GROUP BY ALL
),
daily AS (
  SELECT d.event_day, p.platform, p.event_name, coalesce(c.events, 0) AS events
  FROM (SELECT DISTINCT event_day FROM counts) d
  CROSS JOIN (SELECT DISTINCT platform, event_name FROM counts) p
  LEFT JOIN counts c ON c.event_day = d.event_day AND c.platform IS NOT DISTINCT FROM p.platform
    AND c.event_name IS NOT DISTINCT FROM p.event_name
),
compared AS (
  SELECT *, list(events) OVER (PARTITION BY platform, event_name ORDER BY event_day
    ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS before
  FROM daily
)
SELECT event_day, platform, event_name, events, list_sort(before)[14] AS expected_events,
  CASE WHEN greatest(events, list_sort(before)[14]) < 20 THEN 'normal'
       WHEN events < list_sort(before)[14] / 2.0 THEN 'broken'
       WHEN events > list_sort(before)[14] * 2 THEN 'doubled' ELSE 'normal' END AS status
FROM compared WHERE len(before) = 28
