-- What each sink holds once the whole topic has been ingested.
SELECT sink, msg_time, (event_time AT TIME ZONE 'UTC')::DATE AS event_date, event_type, username
FROM (SELECT *, unnest(['lake', 'serving']) AS sink FROM {{parsed_messages}})
LEFT JOIN user_profiles USING (user_id)
WHERE sink = 'lake'
   OR (event_id || user_id || session_id || event_type || page_url || ip_address IS NOT NULL
       AND event_time IS NOT NULL)
