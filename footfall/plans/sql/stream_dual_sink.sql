SELECT * EXCLUDE (processed_at) FROM {{serving_sorted_load}}
