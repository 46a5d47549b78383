SELECT metric, label_text, earlier_ts AS gap_start, ts AS gap_end,
       (epoch_us(ts) - epoch_us(earlier_ts)) / 1e6 AS gap_seconds,
       round(gap_seconds / 10)::BIGINT - 1 AS missed
FROM {{successive_samples}}
WHERE gap_seconds > 15
