WITH objects AS (
    SELECT topic_partition, msg_offset, msg_time, '' AS prefix, payload AS object
    FROM {{parsed_messages}}
    WHERE NOT unreadable
    UNION ALL
    SELECT topic_partition, msg_offset, msg_time, 'attributes.', payload ->> 'attributes'
    FROM {{parsed_messages}}
    WHERE json_type(payload, '$.attributes') = 'OBJECT'
), members AS (
    SELECT msg_time, prefix || member.key AS field,
           CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                            WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM objects, json_each(object) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY topic_partition, msg_offset, field)
)
SELECT field, json_type, count(*) AS messages, min(msg_time) AS first_seen,
       max(msg_time) AS last_seen,
       field IN ('event_id', 'user_id', 'session_id', 'event_type', 'page_url', 'referrer',
                 'user_agent', 'ip_address', 'timestamp', 'attributes', 'attributes.item_category',
                 'attributes.price', 'attributes.search_query') AS in_schema
FROM members
GROUP BY field, json_type
