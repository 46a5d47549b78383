WITH compared AS (
    SELECT *, msg_offset - lag(msg_offset) OVER in_order - 1 AS skipped,
           msg_time < lag(msg_time) OVER in_order AS early,
           msg_offset > min(msg_offset) OVER (PARTITION BY topic_partition, msg_value) AS repeated,
           count(msg_key) OVER (PARTITION BY topic_partition, msg_key) AS key_messages
    FROM topic_messages
    WINDOW in_order AS (PARTITION BY topic_partition ORDER BY msg_offset)
)
SELECT topic_partition, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (skipped > 0) AS holes, count(*) FILTER (early) AS out_of_order,
       count(msg_value) FILTER (repeated) AS resent, max(key_messages) AS top_key_messages
FROM compared
GROUP BY topic_partition
