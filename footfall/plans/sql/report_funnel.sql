WITH viewed AS (
    SELECT user_id, min(event_time) AS reached FROM serving_events
    WHERE event_type = 'page_view' GROUP BY user_id
), carted AS (
    SELECT user_id, min(event_time) AS reached FROM serving_events JOIN viewed USING (user_id)
    WHERE event_type = 'add_to_cart' AND event_time > viewed.reached GROUP BY user_id
), steps AS (
    SELECT 1 AS step, 'page_view' AS event_type, count(*) AS users FROM viewed
    UNION ALL
    SELECT 2, 'add_to_cart', count(*) FROM carted
    UNION ALL
    SELECT 3, 'checkout', count(DISTINCT user_id) FROM serving_events JOIN carted USING (user_id)
    WHERE event_type = 'checkout' AND event_time > reached
)
SELECT *, users / nullif(lag(users) OVER (ORDER BY step), 0) AS conversion,
       users / nullif(first_value(users) OVER (ORDER BY step), 0) AS overall
FROM steps
