-- The checkouts without their repeats.
SELECT DISTINCT event_id, user_id, event_time, price
FROM serving_events
WHERE event_type = 'checkout'
