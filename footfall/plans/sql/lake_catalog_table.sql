SELECT event_time::DATE AS event_date, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users, count(username) AS enriched, sum(price) AS price_sum
FROM (FROM lake_events UNION ALL FROM {{enrich_events}})
GROUP BY ALL
