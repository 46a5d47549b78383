WITH buyers AS (
    SELECT user_id, max(event_time) AS last_purchase, count(*) AS purchases,
           coalesce(sum(round(price::VARCHAR::DECIMAL(30, 12), 2) * 100), 0)::BIGINT AS spent_cents
    FROM {{distinct_purchases}}
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
