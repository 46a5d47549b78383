SELECT event_id, user_id, country, event_type, event_time, price, NULL AS user_agent
FROM lake_events
UNION ALL
SELECT event_id, user_id, country, event_type, event_time, price, user_agent
FROM {{flatten_attributes}} LEFT JOIN user_profiles USING (user_id)
