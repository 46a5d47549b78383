SELECT name, step_time, count(*) AS series, 100 * sum(rate) AS cpu_percent
FROM {{counter_rates}}
WHERE metric = 'container_cpu_usage_seconds_total' AND name <> ''
GROUP BY ALL
