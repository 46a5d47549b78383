WITH credited AS (
    SELECT p.price,
           coalesce(first(host ORDER BY t.event_time, host), '(direct)') AS first_touch,
           coalesce(first(host ORDER BY t.event_time DESC, host), '(direct)') AS last_touch
    FROM {{distinct_purchases}} AS p
    LEFT JOIN {{paged_events}} AS t
        ON t.user_id = p.user_id AND host IS NOT NULL
       AND t.event_time BETWEEN p.event_time - INTERVAL 168 HOUR AND p.event_time
    GROUP BY p.event_id, p.user_id, p.event_time, p.price
)
SELECT host,
       count(*) FILTER (touch = 'first_touch') AS first_touch_purchases,
       coalesce(sum(price) FILTER (touch = 'first_touch'), 0) AS first_touch_revenue,
       count(*) FILTER (touch = 'last_touch') AS last_touch_purchases,
       coalesce(sum(price) FILTER (touch = 'last_touch'), 0) AS last_touch_revenue
FROM credited UNPIVOT (host FOR touch IN (first_touch, last_touch))
GROUP BY host
