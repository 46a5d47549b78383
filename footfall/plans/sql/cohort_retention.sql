WITH members AS (
    SELECT user_id, date_trunc('week', signup_timestamp AT TIME ZONE 'UTC')::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM user_profiles
)
SELECT cohort_week,
       ((date_trunc('week', event_time AT TIME ZONE 'UTC')::DATE - cohort_week) // 7)::INT
           AS week_number,
       cohort_users, count(DISTINCT user_id) AS active_users,
       active_users / cohort_users AS retention
FROM members JOIN lake_events USING (user_id)
WHERE week_number >= 0
GROUP BY cohort_week, week_number, cohort_users
