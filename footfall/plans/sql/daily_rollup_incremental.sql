SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, event_type, country,
       count(*) AS events, count(DISTINCT user_id) AS users, sum(price) AS price_sum
FROM lake_events
GROUP BY ALL
