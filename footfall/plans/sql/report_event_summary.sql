WITH totals AS (
    SELECT event_type, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
           sum((price::VARCHAR::DECIMAL(28, 10) * 10000000000)::HUGEINT) AS units,
           count(price)::HUGEINT * 100000000 AS units_per_cent
    FROM serving_events
    GROUP BY event_type
), divided AS (
    SELECT *, abs(units) // units_per_cent AS cents, 2 * (abs(units) % units_per_cent) AS rest
    FROM totals
)
SELECT event_type, total_events, unique_users,
       sign(units) * (cents + (rest + cents % 2 > units_per_cent)::INT) / 100 AS avg_item_price
FROM divided
ORDER BY total_events DESC
