SELECT u.country, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM lake_events LEFT JOIN user_profiles AS u USING (user_id)
GROUP BY ALL
