WITH resolved AS (
    SELECT event_id, session_id, event_type, event_time, user_id, coalesce(user_id, (
        SELECT min((later.event_time, later.user_id))[2]
        FROM lake_events later
        WHERE own.user_id IS NULL AND own.session_id <> '' AND later.user_id IS NOT NULL
          AND later.session_id = own.session_id AND later.event_time >= own.event_time
    )) AS resolved_user_id
    FROM lake_events own
)
SELECT *, user_id IS NULL AND resolved_user_id IS NOT NULL AS stitched FROM resolved
