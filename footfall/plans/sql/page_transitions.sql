WITH stepped AS (
    SELECT page AS from_page, lead(page) OVER in_order AS to_page,
           epoch(lead(event_time) OVER in_order) - epoch(event_time) AS duration
    FROM (SELECT DISTINCT session_id, event_time, event_id, page FROM {{paged_events}}
          WHERE event_type = 'page_view' AND session_id <> '')
    WINDOW in_order AS (PARTITION BY session_id ORDER BY event_time, event_id, page)
)
SELECT from_page, to_page, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
       avg(duration) AS mean_seconds
FROM stepped
GROUP BY from_page, to_page
