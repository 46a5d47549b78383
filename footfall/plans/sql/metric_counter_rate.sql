SELECT * EXCLUDE (name) FROM {{counter_rates}}
