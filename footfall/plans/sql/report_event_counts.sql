SELECT event_type, count(*) AS events FROM serving_events GROUP BY event_type
