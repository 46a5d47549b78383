WITH scrapes AS (
    SELECT *, lag(value, 1, 1) OVER (PARTITION BY labels ORDER BY ts) AS earlier
    FROM {{labelled_samples}}
    WHERE metric = 'up' AND value IS NOT NULL
)
SELECT label_text, labels ->> 'job' AS job, instance,
       count(*) AS scrapes,
       avg((value <> 0)::INT) AS availability,
       count(*) FILTER (value = 0 AND earlier <> 0) AS outages,
       max(ts) AS last_scrape,
       arg_max(value, ts) <> 0 AS is_up
FROM scrapes
GROUP BY labels, label_text, instance
