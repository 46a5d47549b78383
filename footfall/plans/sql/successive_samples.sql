-- Every non-null sample but a series' first, with the time and value of the one before.
SELECT *, lag(ts) OVER series AS earlier_ts, lag(value) OVER series AS earlier
FROM {{labelled_samples}}
WHERE value IS NOT NULL
WINDOW series AS (PARTITION BY metric, labels ORDER BY ts)
QUALIFY earlier IS NOT NULL
