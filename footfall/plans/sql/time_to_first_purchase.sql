WITH followed AS (
    SELECT user_id, is_premium, signup_timestamp,
           (SELECT max(processed_at) FROM lake_events) AS observed_to
    FROM user_profiles
    WHERE signup_timestamp >= (SELECT min(processed_at) FROM lake_events)
), waits AS (
    SELECT *, (
        SELECT min(event_time) FROM lake_events
        WHERE user_id = followed.user_id AND event_type = 'checkout'
          AND event_time BETWEEN signup_timestamp AND observed_to
    ) AS bought_at
    FROM followed WHERE signup_timestamp <= observed_to
), days AS (
    SELECT is_premium,
           ((epoch_us(coalesce(bought_at, observed_to)) - epoch_us(signup_timestamp))
               // 86400000000)::INT AS day_number,
           count(bought_at) AS buyers, count(*) - count(bought_at) AS censored
    FROM waits GROUP BY ALL
), risks AS (
    SELECT *, sum(buyers + censored) OVER (PARTITION BY is_premium ORDER BY day_number DESC) AS n
    FROM days
)
SELECT is_premium, day_number, n::BIGINT AS at_risk, buyers, censored,
       1 - product(1 - buyers / n) OVER (PARTITION BY is_premium ORDER BY day_number)
           AS purchased_share
FROM risks
