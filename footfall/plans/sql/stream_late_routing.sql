WITH checkouts AS (
    SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start,
           msg_time >= hour_start + INTERVAL 70 MINUTE AS late, price
    FROM {{parsed_messages}}
    WHERE event_type = 'checkout' AND event_time IS NOT NULL
)
SELECT hour_start,
       count(*) FILTER (NOT late) AS checkouts,
       coalesce(sum(price) FILTER (NOT late), 0) AS revenue,
       count(*) FILTER (late) AS late_checkouts,
       coalesce(sum(price) FILTER (late), 0) AS late_revenue
FROM checkouts
GROUP BY hour_start
