WITH RECURSIVE taken AS (
    SELECT page, next_page, next_page IS NULL AND won AS wins, count(*) AS times
    FROM (SELECT won, unnest(trail) AS page, unnest(trail[2:]) AS next_page FROM {{session_trails}})
    GROUP BY ALL
), chances(horizon, page, moves, probability) AS (
    SELECT 1, page, sum(times), sum(times * wins::INT) / sum(times) FROM taken GROUP BY page
    UNION ALL
    SELECT (SELECT max(horizon) + 1 FROM chances), taken.page, sum(times),
           sum(times * coalesce(probability, wins::INT)) / sum(times)
    FROM taken LEFT JOIN chances ON chances.page = next_page
    WHERE (SELECT max(horizon) FROM chances) < 20
    GROUP BY taken.page
)
SELECT page, moves::BIGINT AS moves, probability FROM chances WHERE horizon = 20
