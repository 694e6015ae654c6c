SELECT source_transaction_id,
  count(DISTINCT coalesce(user_id, user_pseudo_id, '__unknown_user__')) AS identities,
  count(*) AS purchase_rows, count(user_id) AS rows_with_user_id
FROM transaction_base
WHERE event_name = 'purchase' AND source_transaction_id IS NOT NULL
GROUP BY source_transaction_id
HAVING count(DISTINCT coalesce(user_id, user_pseudo_id, '__unknown_user__')) >= 2
