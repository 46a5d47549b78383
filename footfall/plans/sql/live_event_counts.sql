SELECT * FROM {{report_event_counts}}
