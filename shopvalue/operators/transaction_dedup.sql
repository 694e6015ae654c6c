SELECT event_name, CAST(sum(n) AS BIGINT) AS input_rows, count(*) AS kept_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS removed_rows, count(*) FILTER (WHERE n >= 2) AS multi_row_groups,
       CAST(sum(no_id) AS BIGINT) AS rows_without_transaction_id
FROM (SELECT event_name, g_key, count(*) AS n, count(*) FILTER (WHERE tid IS NULL) AS no_id
      FROM commerce_groups GROUP BY event_name, g_key)
GROUP BY event_name
