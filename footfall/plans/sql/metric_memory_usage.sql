SELECT name, step_time,
       sum(value) FILTER (metric = 'container_memory_rss') AS rss_bytes,
       sum(value) FILTER (metric = 'container_memory_cache') AS cache_bytes
FROM {{gauge_values}}
WHERE name <> ''
GROUP BY ALL
