SELECT name, step_time,
       sum(rate) FILTER (metric = 'container_network_receive_bytes_total') AS rx_per_second,
       sum(rate) FILTER (metric = 'container_network_transmit_bytes_total') AS tx_per_second
FROM {{counter_rates}}
WHERE name <> ''
GROUP BY ALL
HAVING coalesce(rx_per_second, tx_per_second) IS NOT NULL
