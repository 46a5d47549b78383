SELECT event_id, user_id, username, email, country, city, device_type, is_premium, session_id,
       event_type, page_url, referrer, ip_address, event_time, item_category, price, search_query,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at
FROM {{parsed_messages}}
ANTI JOIN lake_events USING (event_id)
LEFT JOIN user_profiles USING (user_id)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_time, topic_partition, msg_offset) = 1
