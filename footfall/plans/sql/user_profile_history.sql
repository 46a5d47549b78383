WITH states AS (
    SELECT *, if(is_deleted, NULL, (username, email, country, city, device_type,
                                    signup_timestamp, is_premium)) AS state
    FROM (SELECT * FROM user_profiles UNION BY NAME SELECT * FROM profile_changes)
), effective AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY user_id ORDER BY change_id NULLS FIRST)
)
SELECT user_id, username, email, country, city, device_type, signup_timestamp, is_premium,
       (count(state) OVER in_order)::INT AS version, changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM effective
WINDOW in_order AS (PARTITION BY user_id ORDER BY change_id NULLS FIRST)
QUALIFY is_deleted IS NOT TRUE
