-- Every sample once for each whole minute whose last five minutes hold it, both ends included.
SELECT * FROM (
    SELECT *, to_timestamp((floor(epoch(ts) / 60) + unnest(range(6))) * 60) AS step_time
    FROM {{labelled_samples}}
)
WHERE ts <= step_time
