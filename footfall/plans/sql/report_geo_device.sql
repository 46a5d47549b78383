SELECT country, device_type, count(*) AS event_count, count(DISTINCT user_id) AS active_users
FROM {{filter_known_country}}
GROUP BY ALL
ORDER BY event_count DESC
