SELECT *, false AS inserted FROM user_profiles
UNION ALL
SELECT user_id, username, email, country, city, device_type,
       coalesce(signup_timestamp, TIMESTAMPTZ '2026-04-01 00:00:00+00'),
       coalesce(is_premium, false), true
FROM user_signups ANTI JOIN user_profiles USING (user_id)
WHERE length(user_id) <= 64 AND length(username) <= 100 AND length(email) <= 255
  AND length(country) <= 100 AND length(city) <= 100 AND length(device_type) <= 50
QUALIFY signup_id = min(signup_id) OVER (PARTITION BY user_id)
