SELECT event_date, event_timestamp, event_name, user_pseudo_id,
  coalesce(c.string_value, CAST(c.int_value AS VARCHAR), CAST(c.double_value AS VARCHAR)) AS currency,
  g.int_value AS ga_session_id,
  coalesce(e.int_value, TRY_CAST(e.string_value AS BIGINT)) AS session_engaged_value
FROM (
  SELECT *,
    list_filter(event_params, lambda p: p.key = 'currency')[1].value AS c,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value AS g,
    list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value AS e
  FROM export_events WHERE regexp_full_match(source_table, 'events_[0-9]{8}')
)
