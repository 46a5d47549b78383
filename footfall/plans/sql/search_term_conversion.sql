WITH judged AS (
    SELECT DISTINCT event_id, user_id, event_time,
           trim(regexp_replace(lower(search_query), '[ \t\r\n]+', ' ', 'g'), ' ') AS term,
           EXISTS (
               FROM serving_events AS later
               WHERE later.event_type = 'add_to_cart' AND later.user_id = s.user_id
                 AND later.event_time > s.event_time
                 AND later.event_time <= s.event_time + INTERVAL 30 MINUTE
           ) AS led_to_cart
    FROM serving_events AS s
    WHERE event_type = 'search'
)
SELECT term, count(*) AS searches, count(DISTINCT user_id) AS users,
       count(*) FILTER (led_to_cart) AS converted, converted / searches AS conversion
FROM judged
WHERE term <> ''
GROUP BY term
