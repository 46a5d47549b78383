WITH paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                           + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT user_id, event_id, event_type, event_time FROM lake_events)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM paused
)
SELECT user_id, visit::INT AS session_number, min(event_time) AS started_at,
       max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (event_type = 'checkout') AS checkouts
FROM numbered
GROUP BY user_id, visit
