SELECT table_name, table_type,
  CASE WHEN regexp_full_match(table_name, 'events_[0-9]{8}') THEN 'daily'
       WHEN regexp_full_match(table_name, 'events_intraday_[0-9]{8}') THEN 'intraday'
       ELSE 'other' END AS shard_kind,
  CASE WHEN regexp_full_match(table_name, 'events_([0-9]{8}|intraday_[0-9]{8})')
       THEN CAST(try_strptime(right(table_name, 8), '%Y%m%d') AS DATE) END AS shard_date,
  regexp_full_match(table_name, 'events_[0-9]{8}') AS included
FROM shard_catalog WHERE starts_with(table_name, 'events_')
