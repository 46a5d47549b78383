WITH serving_events AS {{serving_sorted_load}}
SELECT * FROM {{report_event_summary}}
