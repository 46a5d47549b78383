SELECT *, count(*) OVER same_event AS copies
FROM lake_events
WHERE event_id IS NOT NULL
WINDOW same_event AS (
    PARTITION BY event_id, user_id, session_id, event_type, page_url, referrer, ip_address,
                 event_time, item_category, price, search_query
)
QUALIFY row_number() OVER (
    same_event
    ORDER BY processed_at, username NULLS FIRST, email NULLS FIRST, country NULLS FIRST,
             city NULLS FIRST, device_type NULLS FIRST, is_premium NULLS FIRST
) = 1
UNION ALL
SELECT *, 1 FROM lake_events WHERE event_id IS NULL
