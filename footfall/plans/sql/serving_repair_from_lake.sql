SELECT * FROM {{conform_serving}} ANTI JOIN serving_events USING (event_id)
