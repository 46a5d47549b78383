WITH moments AS (
    SELECT unnest([0, 7, 14]) AS days_back, max(processed_at) AS newest FROM lake_events
)
SELECT days_back, event_type, newest - to_hours(24 * days_back) AS as_of, count(*) AS events,
       count(DISTINCT user_id) AS users, max(processed_at) AS last_commit
FROM lake_events JOIN moments ON processed_at <= newest - to_hours(24 * days_back)
GROUP BY ALL
