-- Visits by window functions over each device's whole history.
WITH input AS (
  SELECT month, user_pseudo_id AS device, event_timestamp AS t, session_key
  FROM session_frame WHERE user_pseudo_id IS NOT NULL AND event_name <> 'refund'
),
paused AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY device ORDER BY t) > 1800000000 THEN 1 ELSE 0 END AS pause FROM input
),
visits AS (SELECT *, sum(pause) OVER (PARTITION BY device ORDER BY t) AS visit FROM paused),
keys AS (SELECT device, visit, t, min(session_key) AS k FROM visits WHERE session_key IS NOT NULL GROUP BY ALL),
lost AS (SELECT DISTINCT device, visit, t FROM visits WHERE session_key IS NULL),
found AS (
  SELECT l.device, l.visit, l.t,
    coalesce(arg_max(k.k, k.t) FILTER (WHERE k.t <= l.t), arg_min(k.k, k.t) FILTER (WHERE k.t > l.t)) AS k
  FROM lost l LEFT JOIN keys k ON k.device = l.device AND k.visit = l.visit
  GROUP BY ALL
),
final AS (
  SELECT v.month, v.session_key, f.k,
    coalesce(v.session_key, f.k, v.device || '~' || v.visit) AS session,
    v.session_key IS NULL AND f.k IS NULL AS inferred
  FROM visits v LEFT JOIN found f ON v.session_key IS NULL AND f.device = v.device AND f.visit = v.visit AND f.t = v.t
)
SELECT month, count(*) FILTER (WHERE session_key IS NULL) AS events_without_session,
  count(*) FILTER (WHERE session_key IS NULL AND k IS NOT NULL) AS joined_events,
  count(DISTINCT session) FILTER (WHERE inferred) AS inferred_sessions,
  count(DISTINCT session_key) AS sessions_before, count(DISTINCT session) AS sessions_after
FROM final GROUP BY month
