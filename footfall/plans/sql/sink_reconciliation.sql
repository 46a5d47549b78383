SELECT event_id, user_id, event_type, event_time,
       count(*) FILTER (in_lake) AS lake_rows, count(*) FILTER (NOT in_lake) AS serving_rows,
       CASE WHEN serving_rows = 0 THEN 'missing_in_serving'
            WHEN lake_rows = 0 THEN 'missing_in_lake'
            ELSE 'count_differs' END AS status
FROM (SELECT *, true AS in_lake FROM {{conform_serving}}
      UNION ALL SELECT *, false FROM serving_events)
GROUP BY event_id, user_id, event_type, event_time
HAVING lake_rows <> serving_rows
