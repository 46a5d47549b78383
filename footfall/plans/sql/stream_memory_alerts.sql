WITH judged AS (
    SELECT *, count(*) FILTER (value <= 858993459.2) OVER (PARTITION BY labels ORDER BY ts) AS lows,
           max(ts) OVER (PARTITION BY labels) AS newest
    FROM {{labelled_samples}}
    WHERE metric = 'container_memory_rss' AND name <> '' AND value IS NOT NULL
)
SELECT label_text, min(ts) AS started_at, name, max(ts) AS ended_at, max(value) AS peak_bytes,
       max(ts) = newest AS ongoing
FROM judged
WHERE value > 858993459.2
GROUP BY label_text, name, lows, newest
HAVING max(ts) >= min(ts) + INTERVAL 60 SECOND
