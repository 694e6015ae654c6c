SELECT
  month,
  purchasers::DOUBLE / nullif(active_users, 0) AS purchaser_rate,
  identified_purchasers::DOUBLE / nullif(identified_users, 0) AS identified_purchaser_rate,
  orders::DOUBLE / nullif(purchasers, 0) AS purchase_frequency,
  repeat_purchasers::DOUBLE / nullif(purchasers, 0) AS repeat_purchaser_rate,
  new_purchasers::DOUBLE / nullif(purchasers, 0) AS new_purchaser_rate,
  items_purchased / nullif(orders, 0) AS items_per_order,
  refund_events::DOUBLE / nullif(orders, 0) AS refund_event_rate
FROM monthly_facts
