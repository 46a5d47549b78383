WITH steps AS (
    SELECT DISTINCT user_id, session_id, event_type, event_id, event_time
    FROM {{parsed_messages}}
    WHERE event_id IS NOT NULL AND session_id <> ''
)
SELECT user_id, session_id, cart.event_id AS cart_id, cart.event_time AS cart_time,
       checkout.event_id AS checkout_id, checkout.event_time AS checkout_time
FROM steps AS cart JOIN steps AS checkout USING (user_id, session_id)
WHERE cart.event_type = 'add_to_cart' AND checkout.event_type = 'checkout'
  AND checkout.event_time > cart.event_time
  AND checkout.event_time <= cart.event_time + INTERVAL 30 MINUTE
