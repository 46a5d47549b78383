WITH paused AS (
    SELECT user_id, event_type, event_time,
           event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                        + INTERVAL 30 MINUTE AS opens
    FROM {{parsed_messages}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM paused
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'checkout') AS checkouts
FROM numbered
GROUP BY user_id, visit
