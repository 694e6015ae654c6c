-- Monthly KPIs as month x catalogued metric rows on the table basis.
SELECT
  m.month, m.observed_start_date, m.observed_end_date, m.observed_event_days, m.is_complete_month,
  b.metric_basis, b.currency,
  CAST(k.display_order AS BIGINT) AS display_order, k.metric_group, k.metric_name, k.metric_label, k.metric_unit,
  CAST(CASE k.metric_name
    WHEN 'active_users' THEN m.active_users
    WHEN 'new_users' THEN m.new_users
    WHEN 'sessions' THEN m.sessions
    WHEN 'engagement_rate' THEN m.engagement_rate
    WHEN 'sessions_per_active_user' THEN m.sessions_per_active_user
    WHEN 'purchasers' THEN m.purchasers
    WHEN 'orders' THEN m.orders
    WHEN 'purchase_frequency' THEN m.purchase_frequency
    WHEN 'items_per_order' THEN m.items_per_order
    WHEN 'repeat_purchaser_rate' THEN m.repeat_purchaser_rate
    WHEN 'new_purchaser_rate' THEN m.new_purchaser_rate
    WHEN 'gross_revenue' THEN CASE WHEN b.metric_basis = 'local' THEN m.gross_revenue_local ELSE m.gross_revenue_usd END
    WHEN 'net_revenue' THEN CASE WHEN b.metric_basis = 'local' THEN m.net_revenue_local ELSE m.net_revenue_usd END
    WHEN 'aov' THEN CASE WHEN b.metric_basis = 'local' THEN m.average_order_value_local ELSE m.average_order_value_usd END
    WHEN 'net_aov' THEN CASE WHEN b.metric_basis = 'local' THEN m.net_average_order_value_local ELSE m.net_average_order_value_usd END
    WHEN 'ecommerce_arpu' THEN CASE WHEN b.metric_basis = 'local' THEN m.ecommerce_arpu_local ELSE m.ecommerce_arpu_usd END
    WHEN 'ecommerce_arppu' THEN CASE WHEN b.metric_basis = 'local' THEN m.ecommerce_arppu_local ELSE m.ecommerce_arppu_usd END
    WHEN 'revenue_per_session' THEN CASE WHEN b.metric_basis = 'local' THEN m.revenue_per_session_local ELSE m.revenue_per_session_usd END
    WHEN 'purchaser_rate' THEN m.purchaser_rate
    WHEN 'purchase_session_rate' THEN m.purchase_session_rate
    WHEN 'view_to_cart_user_rate' THEN m.view_to_cart_user_rate
    WHEN 'cart_to_checkout_user_rate' THEN m.cart_to_checkout_user_rate
    WHEN 'checkout_to_purchase_user_rate' THEN m.checkout_to_purchase_user_rate
    WHEN 'purchase_to_view_user_rate' THEN m.purchase_to_view_user_rate
    WHEN 'refund_value_share' THEN CASE WHEN b.metric_basis = 'local' THEN m.refund_value_share_local ELSE m.refund_value_share_usd END
    WHEN 'refund_event_rate' THEN m.refund_event_rate
  END AS DOUBLE) AS metric_value
FROM monthly_metrics m, metric_catalog k, table_basis b
