SELECT * FROM serving_events WHERE is_premium = 1
