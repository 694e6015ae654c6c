SELECT month, count(*) AS new_purchasers
FROM (SELECT analytics_user_key, min(month) AS month FROM kept_commerce
      WHERE event_name = 'purchase' AND analytics_user_key IS NOT NULL
      GROUP BY analytics_user_key)
GROUP BY month
