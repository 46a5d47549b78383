SELECT metric, name,
       if(metric LIKE '%network%', avg(value), sum(value) / 361) AS mean_value,
       if(metric LIKE '%network%' OR count(*) = 361, max(value), greatest(max(value), 0))
           AS max_value
FROM {{container_dashboard_lines}}
GROUP BY metric, name
