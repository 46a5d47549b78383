WITH days AS (
    SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS rows_before
    FROM lake_events
    GROUP BY ALL
), judged AS (
    SELECT *, (event_date + 30 < (SELECT (max(processed_at) AT TIME ZONE 'UTC')::DATE
                                  FROM lake_events)) IS TRUE AS dropped
    FROM days
)
SELECT event_date, rows_before, if(dropped, 0, rows_before) AS rows_after, dropped FROM judged
