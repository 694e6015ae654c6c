-- Money basis and currency label by the report rule.
SELECT
  CASE WHEN purchase_events_with_local_value > 0 AND distinct_purchase_currencies <= 1 THEN 'local'
       WHEN purchase_events_with_usd_value > 0 THEN 'usd'
       ELSE 'local' END AS report_basis,
  CASE WHEN purchase_events_with_local_value > 0 AND distinct_purchase_currencies <= 1
         THEN coalesce(purchase_currencies[1], 'LOCAL')
       WHEN purchase_events_with_usd_value > 0 THEN 'USD'
       ELSE coalesce(purchase_currencies[1], 'LOCAL') END AS report_currency
FROM data_quality
