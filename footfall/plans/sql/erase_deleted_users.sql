WITH deleted AS (
    SELECT user_id, true AS erased FROM profile_changes
    GROUP BY user_id
    HAVING arg_max(is_deleted, change_id)
), held AS (
    SELECT 'user_profiles' AS table_name, user_id FROM user_profiles
    UNION ALL SELECT 'lake_events', user_id FROM lake_events
    UNION ALL SELECT 'serving_events', user_id FROM serving_events
)
SELECT table_name, count(held.table_name) AS rows_before, count(erased) AS rows_removed,
       count(DISTINCT deleted.user_id) AS users_removed, rows_before - rows_removed AS rows_after
FROM (SELECT unnest(['user_profiles', 'lake_events', 'serving_events']) AS table_name)
LEFT JOIN held USING (table_name)
LEFT JOIN deleted USING (user_id)
GROUP BY table_name
