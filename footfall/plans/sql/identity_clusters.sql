WITH RECURSIVE uses AS (
    SELECT * FROM (
        SELECT user_id, 'session' AS kind, session_id AS shared FROM lake_events
        UNION
        SELECT user_id, 'address', ip_address FROM lake_events
    )
    WHERE user_id IS NOT NULL AND shared <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, shared) <= 10
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM uses AS a JOIN uses AS b USING (kind, shared)
), reach(user_id, member) AS (
    SELECT DISTINCT user_id, user_id FROM lake_events WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, other FROM reach JOIN links ON member = one
)
SELECT user_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY user_id
