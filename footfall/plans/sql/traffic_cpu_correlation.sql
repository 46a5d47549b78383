WITH cpu AS (
    SELECT name, floor(epoch(ts) / 60) AS slot,
           sum(if(value < earlier, value, value - earlier)) AS y
    FROM {{successive_samples}}
    WHERE metric = 'container_cpu_usage_seconds_total' AND name <> ''
    GROUP BY ALL
), points AS (
    SELECT *, (SELECT count(*) FROM topic_messages WHERE floor(epoch(msg_time) / 60) = slot) AS x
    FROM cpu
)
SELECT name, count(*) AS minutes,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM points
GROUP BY name
