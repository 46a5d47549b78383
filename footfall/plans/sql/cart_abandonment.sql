WITH judged AS (
    SELECT DISTINCT event_id, user_id, event_time, item_category, price, NOT EXISTS (
        FROM serving_events AS later
        WHERE later.event_type = 'checkout' AND later.user_id = cart.user_id
          AND later.event_time > cart.event_time
          AND later.event_time <= cart.event_time + INTERVAL 24 HOUR
    ) AS lost
    FROM serving_events AS cart
    WHERE event_type = 'add_to_cart'
)
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS cart_date, item_category, count(*) AS carts,
       count(*) FILTER (lost) AS abandoned, abandoned / carts AS abandon_rate,
       coalesce(sum(price) FILTER (lost), 0) AS abandoned_value
FROM judged
GROUP BY cart_date, item_category
