SELECT name, instance, labels ->> 'image' AS registry_image,
       labels ->> 'container_label_com_docker_compose_project' AS label,
       labels ->> 'container_label_com_docker_compose_service' AS service,
       labels ->> 'container_label_com_docker_compose_project_working_dir' AS working_dir,
       (epoch(newest) - value) / 86400 AS running_days
FROM (SELECT *, max(ts) OVER () AS newest FROM {{labelled_samples}})
WHERE metric = 'container_start_time_seconds' AND name <> '' AND ts >= newest - INTERVAL 5 MINUTE
QUALIFY ts = max(ts) OVER (PARTITION BY labels) AND value IS NOT NULL
