SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, event_type,
       count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added,
       count(username) FILTER (added) AS added_with_profile,
       count(*) AS rows_after
FROM (SELECT *, false AS added FROM lake_events UNION ALL SELECT *, true FROM {{enrich_events}})
GROUP BY ALL
