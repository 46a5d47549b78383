WITH changed AS (
    SELECT * FROM (
        SELECT * FROM user_profiles
        UNION BY NAME
        SELECT * FROM profile_changes WHERE changed_at <= {{topic_midpoint}}
    )
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC NULLS LAST) = 1
), profiles AS (
    SELECT *, false AS later FROM user_profiles
    UNION ALL BY NAME
    SELECT *, true AS later FROM changed WHERE is_deleted IS NOT TRUE
)
SELECT topic_partition, msg_offset, event_id, user_id,
       username, email, country, city, device_type, is_premium
FROM (SELECT *, msg_time > {{topic_midpoint}} AS later FROM {{parsed_messages}})
LEFT JOIN profiles USING (user_id, later)
