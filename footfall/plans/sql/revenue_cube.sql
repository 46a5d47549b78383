SELECT grouping(country, device_type, item_category)::INT AS level,
       country, device_type, item_category,
       count(*) AS checkouts, count(DISTINCT user_id) AS buyers, sum(price) AS revenue
FROM serving_events
WHERE event_type = 'checkout'
GROUP BY CUBE (country, device_type, item_category)
HAVING count(*) > 0
