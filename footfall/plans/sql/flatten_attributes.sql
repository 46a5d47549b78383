SELECT event_id, user_id, session_id, event_type, page_url, referrer, user_agent, ip_address,
       "timestamp" AS timestamp_text,
       try_cast("timestamp" AS TIMESTAMPTZ) AS event_time,
       attributes.item_category, attributes.price, attributes.search_query
FROM outbox_events
