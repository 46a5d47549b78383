WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_time)
                             RANGE 59999999 PRECEDING) AS recent
    FROM (SELECT DISTINCT user_id, event_id, event_time FROM lake_events)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, max(recent) AS peak_events,
       first(event_time ORDER BY recent DESC, event_time) AS peak_at,
       count(*) FILTER (recent >= 30) AS burst_events, count(*) AS events
FROM counted
GROUP BY user_id
HAVING peak_events >= 30
