-- Every message with its payload's fields, all null if the payload is no JSON object.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body FROM topic_messages
), payloads AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS payload FROM texts
)
SELECT topic_partition, msg_offset, msg_time, msg_value, payload,
       payload IS NULL AS unreadable,
       payload ->> 'event_id' AS event_id,
       payload ->> 'user_id' AS user_id,
       payload ->> 'session_id' AS session_id,
       payload ->> 'event_type' AS event_type,
       payload ->> 'page_url' AS page_url,
       payload ->> 'referrer' AS referrer,
       payload ->> 'user_agent' AS user_agent,
       payload ->> 'ip_address' AS ip_address,
       payload ->> 'timestamp' AS timestamp_text,
       try_cast(payload ->> 'timestamp' AS TIMESTAMPTZ) AS event_time,
       payload ->> '$.attributes.item_category' AS item_category,
       CASE WHEN json_type(payload, '$.attributes.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> '$.attributes.price' AS DOUBLE) END AS price,
       payload ->> '$.attributes.search_query' AS search_query
FROM payloads
