WITH steps AS (
    SELECT country, device_type, user_id, event_type, epoch_us(event_time) AS moment,
           dense_rank() OVER (ORDER BY country, device_type, user_id) AS member
    FROM serving_events
), journeys AS (
    SELECT v.*, cart.moment - v.moment AS to_cart, checkout.moment - v.moment AS to_checkout
    FROM (FROM steps WHERE event_type = 'page_view') AS v
    ASOF LEFT JOIN (FROM steps WHERE event_type = 'add_to_cart') AS cart
        ON v.member = cart.member AND v.moment < cart.moment
    ASOF LEFT JOIN (FROM steps WHERE event_type = 'checkout') AS checkout
        ON v.member = checkout.member AND cart.moment < checkout.moment
)
SELECT country, device_type, count(DISTINCT user_id) AS viewed,
       count(DISTINCT user_id) FILTER (to_cart <= 3600e6) AS carted,
       count(DISTINCT user_id) FILTER (to_checkout <= 3600e6) AS bought,
       bought / viewed AS conversion
FROM journeys
GROUP BY country, device_type
