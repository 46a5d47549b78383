SELECT sink, event_date, event_type, count(*) AS events, count(username) AS enriched
FROM {{delivered_events}}
GROUP BY ALL
