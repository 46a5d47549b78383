WITH active AS (
    SELECT *, min(active_on) OVER (PARTITION BY user_id) AS first_on
    FROM (SELECT DISTINCT user_id, (event_time AT TIME ZONE 'UTC')::DATE AS active_on
          FROM lake_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
)
SELECT event_date,
       count(*) FILTER (active_on = event_date) AS daily_users,
       count(DISTINCT user_id) FILTER (active_on > event_date - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users,
       count(*) FILTER (first_on = event_date) AS new_users,
       daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT active_on AS event_date FROM active)
JOIN active ON active_on BETWEEN event_date - 27 AND event_date
GROUP BY event_date
