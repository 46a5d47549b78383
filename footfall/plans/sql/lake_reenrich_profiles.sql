WITH judged AS (
    SELECT *, coalesce(username, email, country, city, device_type, is_premium::VARCHAR) IS NULL
              AS blank
    FROM lake_events
)
SELECT event_id, user_id, username, email, country, city, device_type, is_premium,
       event_type, event_time, processed_at
FROM judged
WHERE NOT blank
UNION ALL
SELECT event_id, user_id, u.username, u.email, u.country, u.city, u.device_type, u.is_premium,
       event_type, event_time, processed_at
FROM judged LEFT JOIN user_profiles AS u USING (user_id)
WHERE blank
