SELECT object_key, feed, modified_at, strlen(body) AS size_bytes,
       split_part(object_key, '/', -1) AS base_name,
       'raw/' || feed || '/2025-12-01/' || replace(base_name, extension, '.parquet')
           AS landing_path,
       count(*) OVER (PARTITION BY landing_path) > 1 AS name_clash
FROM source_objects
JOIN (
    VALUES ('customers/', 'customers', '.csv'),
           ('call logs/', 'call_center_logs', '.csv'),
           ('social_medias/', 'social_media', '.json')
) AS feeds(folder, feed, extension) ON starts_with(object_key, folder)
WHERE NOT ends_with(object_key, '/')
