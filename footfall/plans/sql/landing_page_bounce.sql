WITH visits AS (
    SELECT first(page ORDER BY event_time, event_id, page)
               FILTER (event_type = 'page_view') AS landing_page,
           count(DISTINCT event_id) = 1 AS bounced, bool_or(event_type = 'checkout') AS bought,
           epoch(max(event_time)) - epoch(min(event_time)) AS duration
    FROM {{paged_events}}
    WHERE session_id <> ''
    GROUP BY session_id
)
SELECT landing_page, count(*) AS sessions, count(*) FILTER (bounced) AS bounces,
       count(*) FILTER (bought) AS converted, bounces / sessions AS bounce_rate,
       avg(duration) AS mean_seconds
FROM visits
WHERE landing_page IS NOT NULL
GROUP BY landing_page
