SELECT table_name, source, count(*) AS row_count,
       count(DISTINCT loaded_at) AS loads, max(loaded_at) AS last_loaded
FROM (
    SELECT 'customers_raw', source_file, load_timestamp FROM customers_raw
    UNION ALL SELECT 'agents_raw', NULL, load_timestamp FROM agents_raw
    UNION ALL SELECT 'call_logs_raw', source_file, load_timestamp FROM call_logs_raw
    UNION ALL
    SELECT 'social_media_raw', source_file, read_stamp(load_timestamp) FROM social_media_raw
    UNION ALL SELECT 'web_forms_raw', source_table, read_stamp(load_timestamp) FROM web_forms_raw
) AS loaded(table_name, source, loaded_at)
GROUP BY ALL
