WITH days AS (
    SELECT (processed_at AT TIME ZONE 'UTC')::DATE AS processed_date, count(*) AS events,
           count(DISTINCT processed_at) AS batches, count(*) FILTER (delay < 0) AS ahead,
           count(*) FILTER (delay BETWEEN 0 AND 999999) AS sub_second,
           list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM (SELECT *, epoch_us(processed_at) - epoch_us(event_time) AS delay FROM lake_events)
    GROUP BY ALL
)
SELECT * EXCLUDE (delays),
       delays[(len(delays) * 50 + 99) // 100] AS p50_us,
       delays[(len(delays) * 95 + 99) // 100] AS p95_us,
       delays[(len(delays) * 99 + 99) // 100] AS p99_us,
       delays[-1] AS max_us
FROM days
