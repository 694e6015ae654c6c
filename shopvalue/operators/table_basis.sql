-- Money basis and currency label by the table rule.
SELECT
  CASE WHEN distinct_purchase_currencies <= 1 AND purchase_events_with_local_value > 0
       THEN 'local' ELSE 'usd' END AS metric_basis,
  CASE WHEN distinct_purchase_currencies <= 1 AND purchase_events_with_local_value > 0
       THEN coalesce(purchase_currencies[1], 'LOCAL') ELSE 'USD' END AS currency
FROM data_quality
