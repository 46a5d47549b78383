WITH cut AS (
    SELECT *, nullif(strpos(user_agent, '/'), 0) AS slash,
           regexp_extract(user_agent[nullif(strpos(user_agent, '('), 0) + 1:], '^([^;)]*)[;)]', 1)
               AS bracketed
    FROM {{parsed_messages}} WHERE NOT unreadable
), counted AS (
    SELECT nullif(left(user_agent, slash - 1), '') AS browser,
           nullif(regexp_extract(user_agent[slash + 1:], '^[0-9]*'), '') AS major_version,
           CASE WHEN NOT starts_with(bracketed, '+') THEN nullif(bracketed, '') END AS platform,
           count(*) AS events, count(DISTINCT user_id) AS users,
           count(DISTINCT nullif(session_id, '')) AS sessions,
           count(DISTINCT nullif(session_id, '')) FILTER (event_type = 'checkout') AS converted
    FROM cut GROUP BY ALL
)
SELECT *, converted / nullif(sessions, 0) AS conversion FROM counted
