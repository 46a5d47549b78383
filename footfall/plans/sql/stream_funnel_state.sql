WITH activity AS (
    SELECT * FROM {{parsed_messages}} WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), viewed AS (
    SELECT *, min(event_time) FILTER (event_type = 'page_view')
              OVER (PARTITION BY user_id) AS viewed_at
    FROM activity
), carted AS (
    SELECT *, min(event_time) FILTER (event_type = 'add_to_cart' AND event_time > viewed_at)
              OVER (PARTITION BY user_id) AS carted_at
    FROM viewed
), bought AS (
    SELECT user_id, viewed_at, carted_at,
           min(event_time) FILTER (event_type = 'checkout' AND event_time > carted_at) AS bought_at,
           max(event_time) AS last_seen
    FROM carted
    GROUP BY ALL
)
SELECT user_id, list_count([viewed_at, carted_at, bought_at])::INT AS stage,
       viewed_at, carted_at, bought_at, last_seen
FROM bought
