SELECT username, email,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_additions,
       count(*) FILTER (event_type = 'checkout') AS checkouts,
       sum(price) FILTER (event_type = 'checkout') AS total_spent
FROM {{filter_premium}}
GROUP BY ALL
ORDER BY total_spent DESC NULLS LAST
