SELECT metric, label_text, to_timestamp(floor(epoch(ts) / 300) * 300) AS bucket_start,
       count(*) AS samples, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, arg_max(value, ts) AS last_value
FROM {{labelled_samples}}
WHERE value IS NOT NULL
GROUP BY ALL
