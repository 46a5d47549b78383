SELECT (processed_at AT TIME ZONE 'UTC')::DATE AS processed_date, count(*) AS events,
       count(*) FILTER (event_time IS NULL OR event_id || user_id || session_id || event_type
                                              || page_url || ip_address IS NULL)
           AS missing_required,
       count(user_id) FILTER (username IS NULL) AS unknown_user,
       count(*) FILTER (NOT is_sale AND event_type NOT IN ('page_view', 'click', 'search'))
           AS unknown_type,
       count(*) FILTER (is_sale AND (price BETWEEN 10 AND 1500) IS NOT TRUE) AS bad_price,
       count(*) FILTER (is_sale AND item_category IS NULL) AS missing_category,
       count(*) FILTER (event_type = 'search' AND coalesce(search_query, '') = '') AS missing_query,
       count(*) FILTER (event_time > processed_at) AS future_time
FROM (SELECT *, event_type IN ('add_to_cart', 'checkout') AS is_sale FROM lake_events)
GROUP BY ALL
