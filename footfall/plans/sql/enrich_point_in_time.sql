WITH applied AS (
    SELECT m.*, (SELECT max(change_id) FROM profile_changes AS c
                 WHERE c.user_id = m.user_id AND c.changed_at <= m.event_time) AS change_id
    FROM {{parsed_messages}} AS m
), profiles AS (
    SELECT * FROM user_profiles
    UNION BY NAME
    SELECT * FROM profile_changes WHERE NOT is_deleted
)
SELECT topic_partition, msg_offset, event_id, a.user_id, event_time, a.change_id,
       username, email, country, city, device_type, is_premium
FROM applied AS a
LEFT JOIN profiles AS p ON p.user_id = a.user_id AND p.change_id IS NOT DISTINCT FROM a.change_id
