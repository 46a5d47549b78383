SELECT metric, label_text, ts, instance, name, value
FROM {{labelled_samples}}
WHERE regexp_full_match(metric, 'container_memory_.*')
  AND regexp_full_match(name, 'edge_.*|broker_.*|cache')
  AND ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 6 HOUR
  AND value IS NOT NULL
