-- The distinct metric samples with their host, container name and label text.
SELECT *, labels ->> 'instance' AS instance, labels ->> 'name' AS name,
       coalesce(array_to_string(
           [entry.key || '=' || entry.value
            FOR entry IN list_sort(map_entries(labels::JSON::MAP(VARCHAR, VARCHAR)))], ','
       ), '') AS label_text
FROM (SELECT DISTINCT * FROM metric_samples)
