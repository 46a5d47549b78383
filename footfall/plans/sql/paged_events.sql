-- The serving rows with their page and their referrer's host.
SELECT *, regexp_extract(page_url, '^[^?#]*') AS page,
       nullif(lower(regexp_extract(referrer, '://([^/:?#]*)', 1)), '') AS host
FROM serving_events
