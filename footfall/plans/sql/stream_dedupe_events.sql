SELECT DISTINCT event_id, user_id, event_type, event_time
FROM {{parsed_messages}}
WHERE event_id IS NOT NULL
