SELECT coalesce(array_to_string(trail[-3:], ' > '), '') AS path, count(*) AS sessions,
       count(*) / sum(count(*)) OVER () AS share
FROM {{session_trails}}
WHERE won
GROUP BY path
