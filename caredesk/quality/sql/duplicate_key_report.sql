SELECT table_name, column_name, key_value,
       count(*) AS occurrences, count(DISTINCT loaded_at) AS loads,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM (
    SELECT 'agents_raw', 'id', CAST(id AS VARCHAR), load_timestamp FROM agents_raw
    UNION ALL
    SELECT 'call_logs_raw', 'record_id', CAST(record_id AS VARCHAR), load_timestamp
    FROM call_logs_raw
    UNION ALL
    SELECT 'call_logs_raw', 'call_id', call_id, load_timestamp FROM call_logs_raw
    UNION ALL
    SELECT 'customers_raw', 'customer_id', customer_id, load_timestamp FROM customers_raw
    UNION ALL
    SELECT 'customers_raw', 'email', email, load_timestamp FROM customers_raw
    UNION ALL
    SELECT 'social_media_raw', 'complaint_id', complaint_id, load_timestamp
    FROM curated_social_media
    UNION ALL
    SELECT 'web_forms_raw', 'request_id', request_id, load_timestamp FROM curated_web_forms
) AS keys(table_name, column_name, key_value, loaded_at)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
