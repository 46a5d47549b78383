-- The latest value of each memory series at each minute, unless it is stale.
SELECT metric, name, step_time, value
FROM {{windowed_samples}}
WHERE metric IN ('container_memory_rss', 'container_memory_cache')
QUALIFY ts = max(ts) OVER (PARTITION BY metric, labels, step_time) AND value IS NOT NULL
