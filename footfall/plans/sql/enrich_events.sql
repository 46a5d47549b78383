SELECT event_id, user_id, username, email, country, city, device_type, is_premium, session_id,
       event_type, page_url, referrer, ip_address, event_time, item_category, price, search_query,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at
FROM {{parsed_messages}} LEFT JOIN user_profiles USING (user_id)
