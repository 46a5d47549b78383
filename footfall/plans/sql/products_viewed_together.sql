WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY page) AS reach,
           count(DISTINCT session_id) OVER () AS all_sessions
    FROM (SELECT DISTINCT session_id, page FROM {{paged_events}}
          WHERE starts_with(page, '/p/') AND session_id <> '')
)
SELECT a.page AS product,
       (row_number() OVER (PARTITION BY a.page ORDER BY count(*) DESC, b.page))::INT AS pair_rank,
       b.page AS other_product, count(*) AS sessions,
       count(*) * a.all_sessions / a.reach / b.reach AS lift
FROM held AS a JOIN held AS b ON a.session_id = b.session_id AND a.page <> b.page
GROUP BY a.page, b.page, a.reach, b.reach, a.all_sessions
QUALIFY pair_rank <= 5
