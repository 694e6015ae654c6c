SELECT coalesce(max(month) FILTER (WHERE is_complete_month), max(month)) AS reporting_month,
       max(month) AS latest_available_month,
       max(month) FILTER (WHERE is_complete_month) IS NOT NULL AS has_complete_month
FROM monthly_traffic
HAVING count(*) > 0
