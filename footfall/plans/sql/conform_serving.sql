SELECT * REPLACE (is_premium::TINYINT AS is_premium,
                  date_trunc('second', event_time) AS event_time,
                  date_trunc('second', processed_at) AS processed_at)
FROM lake_events
WHERE event_id || user_id || session_id || event_type || page_url || ip_address IS NOT NULL
  AND event_time IS NOT NULL
