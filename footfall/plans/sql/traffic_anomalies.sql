WITH span AS (
    SELECT unnest(generate_series(epoch_us(min(processed_at)) // 3600000000,
                                  epoch_us(max(processed_at)) // 3600000000)) AS slot
    FROM serving_events
), counted AS (
    SELECT event_type, floor(epoch(event_time) / 3600) AS slot, count(DISTINCT event_id) AS seen
    FROM serving_events
    GROUP BY ALL
), compared AS (
    SELECT event_type, slot, coalesce(seen, 0) AS events,
           list(events) OVER (PARTITION BY event_type, slot % 24 ORDER BY slot
                              ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS week
    FROM (SELECT DISTINCT event_type, span.slot FROM counted, span)
    LEFT JOIN counted USING (event_type, slot)
), centred AS (
    SELECT *, list_sort(week)[4] AS expected FROM compared WHERE len(week) = 7
)
SELECT event_type, to_timestamp(slot * 3600) AS hour_start, events, expected,
       list_sort([abs(n - expected) FOR n IN week])[4] AS spread,
       CASE WHEN abs(events - expected) <= 5 * greatest(spread, 1) THEN 'normal'
            WHEN events > expected THEN 'spike' ELSE 'drop' END AS verdict
FROM centred
