-- One-row coverage report of the commerce base.
WITH counts AS (
  SELECT
    min(event_date) AS data_start_date,
    max(event_date) AS data_end_date,
    count(*) AS commerce_events,
    count(*) FILTER (WHERE event_name = 'purchase') AS purchase_events,
    count(*) FILTER (WHERE event_name = 'refund') AS refund_events,
    count(*) FILTER (WHERE event_name = 'purchase' AND analysis_eligible) AS eligible_purchase_events,
    count(*) FILTER (WHERE event_name = 'purchase' AND NOT analysis_eligible) AS purchase_events_missing_user_id,
    count(*) FILTER (WHERE event_name = 'purchase' AND transaction_id_missing) AS purchase_events_missing_transaction_id,
    count(*) FILTER (WHERE event_name = 'purchase' AND NOT revenue_value_present) AS purchase_events_missing_revenue,
    count(*) FILTER (WHERE event_name = 'purchase' AND local_value_present) AS purchase_events_with_local_value,
    count(*) FILTER (WHERE event_name = 'purchase' AND usd_value_present) AS purchase_events_with_usd_value,
    count(DISTINCT currency) FILTER (WHERE event_name = 'purchase') AS distinct_purchase_currencies
  FROM transaction_base
),
currencies AS (
  SELECT coalesce(list(currency ORDER BY currency) FILTER (WHERE rn <= 10), []) AS purchase_currencies
  FROM (SELECT currency, row_number() OVER (ORDER BY currency) AS rn
        FROM (SELECT DISTINCT currency FROM transaction_base
              WHERE event_name = 'purchase' AND currency IS NOT NULL))
)
SELECT
  data_start_date, data_end_date, commerce_events, purchase_events, refund_events,
  eligible_purchase_events, purchase_events_missing_user_id,
  purchase_events_missing_transaction_id, purchase_events_missing_revenue,
  purchase_events_with_local_value, purchase_events_with_usd_value,
  distinct_purchase_currencies, purchase_currencies,
  eligible_purchase_events::DOUBLE / nullif(purchase_events, 0) AS user_id_coverage_rate,
  (purchase_events - purchase_events_missing_transaction_id)::DOUBLE / nullif(purchase_events, 0) AS transaction_id_coverage_rate,
  (purchase_events - purchase_events_missing_revenue)::DOUBLE / nullif(purchase_events, 0) AS revenue_coverage_rate
FROM counts, currencies
