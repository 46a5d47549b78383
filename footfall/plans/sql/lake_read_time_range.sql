FROM lake_events
WHERE event_time >= TIMESTAMPTZ '2026-03-02 00:00:00+03:30'
  AND event_time < TIMESTAMPTZ '2026-03-09 00:00:00+03:30'
