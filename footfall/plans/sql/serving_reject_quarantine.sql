SELECT topic_partition, msg_offset, msg_time,
       CASE WHEN unreadable THEN 'unreadable'
            WHEN timestamp_text IS NOT NULL AND event_time IS NULL THEN 'bad_time'
            ELSE 'missing_field' END AS reason,
       concat_ws(',', if(event_id IS NULL, 'event_id', NULL),
                      if(user_id IS NULL, 'user_id', NULL),
                      if(session_id IS NULL, 'session_id', NULL),
                      if(event_type IS NULL, 'event_type', NULL),
                      if(page_url IS NULL, 'page_url', NULL),
                      if(ip_address IS NULL, 'ip_address', NULL),
                      if(event_time IS NULL, 'event_time', NULL)) AS missing,
       octet_length(msg_value) AS payload_bytes
FROM {{parsed_messages}}
WHERE missing <> ''
