-- The extrapolated per-second rate of each counter series at each minute.
WITH rises AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, labels, step_time ORDER BY ts) AS earlier
    FROM {{windowed_samples}}
    WHERE ends_with(metric, '_total') AND value IS NOT NULL
), windows AS (
    SELECT metric, labels, label_text, name, step_time, count(*) AS samples,
           sum(if(value < earlier, value, value - earlier)) AS rise,
           arg_min(value, ts) AS opening,
           epoch_us(max(ts)) - epoch_us(min(ts)) AS span,
           epoch_us(min(ts)) - epoch_us(step_time) + 300000000 AS front,
           epoch_us(step_time) - epoch_us(max(ts)) AS back
    FROM rises
    GROUP BY metric, labels, label_text, name, step_time
    HAVING count(*) >= 2
), extended AS (
    SELECT *, span / (samples - 1) AS spacing,
           least(if(front < 11 * spacing / 10, front, spacing / 2),
                 if(rise > 0 AND opening >= 0, span * opening / rise, NULL)) AS front_extension,
           if(back < 11 * spacing / 10, back, spacing / 2) AS back_extension
    FROM windows
)
SELECT metric, label_text, name, step_time, samples,
       rise * (span + front_extension + back_extension) / span / 300 AS rate
FROM extended
