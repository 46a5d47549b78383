WITH batches AS (
    SELECT processed_at, lag(processed_at) OVER (ORDER BY processed_at) AS stopped_at
    FROM (SELECT DISTINCT processed_at FROM lake_events)
), waits AS (
    SELECT *, (epoch_us(processed_at) - epoch_us(event_time)) / 1e6 AS seconds
    FROM lake_events JOIN batches USING (processed_at)
)
SELECT stopped_at, processed_at AS resumed_at,
       count(*) AS overdue_events, max(seconds) AS longest_wait_seconds
FROM waits
WHERE event_time > stopped_at AND seconds > 15 * 60
GROUP BY ALL
