WITH reported AS (
    SELECT * FROM {{labelled_samples}} WHERE starts_with(metric, 'container') AND instance <> ''
)
SELECT 'host' AS picker, instance AS host, NULL AS container FROM reported
UNION
SELECT 'container', instance, name FROM reported WHERE name <> ''
