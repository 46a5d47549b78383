WITH changes AS (
    SELECT 'append' AS operation,
           date_trunc('week', processed_at AT TIME ZONE 'UTC')::DATE AS week_start,
           count(*) AS added
    FROM lake_events
    GROUP BY ALL
    UNION ALL
    SELECT 'compact', NULL, 0
)
SELECT (row_number() OVER in_order)::INT AS version, operation, week_start,
       row_number() OVER in_order > count(*) OVER () - 2 AS kept,
       if(kept, sum(added) OVER in_order, NULL)::BIGINT AS row_count
FROM changes
WINDOW in_order AS (ORDER BY week_start NULLS LAST)
