WITH readings AS (
    SELECT * FROM {{gauge_values}}
    UNION ALL
    SELECT metric, name, step_time, rate * if(metric LIKE '%cpu%', 100, 1)
    FROM {{counter_rates}}
    WHERE metric IN ('container_cpu_usage_seconds_total', 'container_network_receive_bytes_total',
                     'container_network_transmit_bytes_total')
)
SELECT metric, name, step_time, sum(value) AS value
FROM readings
WHERE name <> ''
  AND (SELECT floor(epoch(max(ts)) / 60) FROM metric_samples) - epoch(step_time) / 60
      BETWEEN 0 AND 360
GROUP BY ALL
