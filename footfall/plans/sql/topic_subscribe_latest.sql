WITH held AS (
    SELECT topic_partition, max(msg_offset) FILTER (msg_time <= {{topic_midpoint}}) AS held
    FROM topic_messages
    GROUP BY topic_partition
)
SELECT topic_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
FROM topic_messages JOIN held USING (topic_partition)
WHERE held IS NULL OR msg_offset > held
GROUP BY topic_partition
