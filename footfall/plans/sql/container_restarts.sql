SELECT label_text, ts AS seen_at, name,
       (row_number() OVER (PARTITION BY labels ORDER BY ts))::INT AS restart_number,
       value - earlier AS seconds_between_starts,
       (SELECT arg_max(m.value, m.ts) FROM metric_samples AS m
        WHERE m.metric = 'container_memory_rss' AND m.labels = s.labels
          AND m.ts < s.ts AND m.ts >= s.ts - INTERVAL 5 MINUTE) AS rss_before
FROM {{successive_samples}} AS s
WHERE metric = 'container_start_time_seconds' AND name <> '' AND value > earlier
