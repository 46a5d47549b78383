WITH counted AS (
    SELECT country, page, count(DISTINCT event_id) AS views, count(DISTINCT user_id) AS users
    FROM {{paged_events}}
    WHERE event_type = 'page_view' AND country IS NOT NULL
    GROUP BY ALL
)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY views DESC, page))::INT AS page_rank,
       page, views, users, views / sum(views) OVER (PARTITION BY country) AS share
FROM counted
QUALIFY page_rank <= 10
