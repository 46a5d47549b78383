SELECT to_timestamp(floor((epoch(event_time) + 12600) / 3600) * 3600 - 12600) AS bucket_start,
       event_type,
       strftime((event_time AT TIME ZONE 'UTC') + INTERVAL 210 MINUTE, '%Y-%m-%d %H:00')
           AS local_hour,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM serving_events
GROUP BY ALL
