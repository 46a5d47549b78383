SELECT to_timestamp((floor(epoch(event_time) / 300) - back) * 300) AS window_start,
       country, event_type, count(*) AS events, sum(price) AS price_sum
FROM (SELECT *, unnest([0, 1]) AS back FROM {{parsed_messages}})
LEFT JOIN user_profiles USING (user_id)
WHERE event_time IS NOT NULL
GROUP BY ALL
