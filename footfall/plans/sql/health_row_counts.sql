SELECT 'user_profiles' AS table_name, count(*) AS row_count FROM user_profiles
UNION ALL
SELECT 'serving_events', count(*) FROM serving_events
