WITH totals AS (
    SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
           sum((price::VARCHAR::DECIMAL(28, 10) * 10000000000)::HUGEINT) AS units,
           count(price)::HUGEINT * 100000000 AS units_per_cent
    FROM lake_events
    GROUP BY event_type
)
SELECT event_type, event_count, unique_users,
       sign(units) * ((2 * abs(units) + units_per_cent) // (2 * units_per_cent)) / 100 AS avg_price
FROM totals
ORDER BY event_count DESC
