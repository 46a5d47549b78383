SELECT * FROM serving_events WHERE country IS NOT NULL
