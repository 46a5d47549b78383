-- Each session's viewed pages before its first checkout, with runs of one page collapsed.
WITH visits AS (
    SELECT checkout_at IS NOT NULL AS won,
           coalesce(list(page ORDER BY event_time, event_id, page) FILTER (
               event_type = 'page_view' AND (checkout_at IS NULL OR event_time < checkout_at)
           ), []) AS seen
    FROM (SELECT *, min(event_time) FILTER (event_type = 'checkout')
                    OVER (PARTITION BY session_id) AS checkout_at
          FROM {{paged_events}} WHERE session_id <> '')
    GROUP BY session_id, checkout_at
)
SELECT won, list_filter(seen, lambda page, i: i = 1 OR page <> seen[i - 1]) AS trail FROM visits
