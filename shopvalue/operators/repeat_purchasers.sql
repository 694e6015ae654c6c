SELECT month, count(*) AS purchasers, count(*) FILTER (WHERE n >= 2) AS repeat_purchasers
FROM (SELECT month, analytics_user_key, count(*) AS n FROM kept_commerce
      WHERE event_name = 'purchase' AND analytics_user_key IS NOT NULL
      GROUP BY month, analytics_user_key)
GROUP BY month
