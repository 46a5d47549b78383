SELECT * EXCLUDE (changed_at, is_deleted) RENAME (change_id AS last_change_id)
FROM (SELECT * FROM user_profiles UNION BY NAME SELECT * FROM profile_changes)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC NULLS LAST) = 1
    AND is_deleted IS NOT TRUE
