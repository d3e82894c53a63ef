SELECT *, failures = 0 AS passed
FROM (
    SELECT 'agents', 'id', 'not_null', count(*)
    FROM curated_agents WHERE id IS NULL
    UNION ALL SELECT 'agents', 'name', 'not_null', count(*)
    FROM curated_agents WHERE name IS NULL
    UNION ALL SELECT 'agents', 'ingestion_timestamp', 'not_null', count(*)
    FROM curated_agents WHERE ingestion_timestamp IS NULL
    UNION ALL SELECT 'agents', 'load_timestamp', 'not_null', count(*)
    FROM curated_agents WHERE load_timestamp IS NULL
    UNION ALL SELECT 'agents', 'id', 'unique', count(id)
    FROM (SELECT id FROM curated_agents GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'call_center_logs', 'record_id', 'not_null', count(*)
    FROM curated_call_logs WHERE record_id IS NULL
    UNION ALL SELECT 'call_center_logs', 'agent_id', 'not_null', count(*)
    FROM curated_call_logs WHERE agent_id IS NULL
    UNION ALL SELECT 'call_center_logs', 'customer_id', 'not_null', count(*)
    FROM curated_call_logs WHERE customer_id IS NULL
    UNION ALL SELECT 'call_center_logs', 'call_id', 'not_null', count(*)
    FROM curated_call_logs WHERE call_id IS NULL
    UNION ALL SELECT 'call_center_logs', 'ingestion_timestamp', 'not_null', count(*)
    FROM curated_call_logs WHERE ingestion_timestamp IS NULL
    UNION ALL SELECT 'call_center_logs', 'load_timestamp', 'not_null', count(*)
    FROM curated_call_logs WHERE load_timestamp IS NULL
    UNION ALL SELECT 'call_center_logs', 'record_id', 'unique', count(record_id)
    FROM (SELECT record_id FROM curated_call_logs GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'call_center_logs', 'call_id', 'unique', count(call_id)
    FROM (SELECT call_id FROM curated_call_logs GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'customers', 'customer_id', 'not_null', count(*)
    FROM curated_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'customers', 'name', 'not_null', count(*)
    FROM curated_customers WHERE name IS NULL
    UNION ALL SELECT 'customers', 'email', 'not_null', count(*)
    FROM curated_customers WHERE email IS NULL
    UNION ALL SELECT 'customers', 'signup_date', 'not_null', count(*)
    FROM curated_customers WHERE signup_date IS NULL
    UNION ALL SELECT 'customers', 'customer_id', 'unique', count(customer_id)
    FROM (SELECT customer_id FROM curated_customers GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'customers', 'email', 'unique', count(email)
    FROM (SELECT email FROM curated_customers GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'social_media', 'complaint_id', 'not_null', count(*)
    FROM curated_social_media WHERE complaint_id IS NULL
    UNION ALL SELECT 'social_media', 'customer_id', 'not_null', count(*)
    FROM curated_social_media WHERE customer_id IS NULL
    UNION ALL SELECT 'social_media', 'agent_id', 'not_null', count(*)
    FROM curated_social_media WHERE agent_id IS NULL
    UNION ALL SELECT 'social_media', 'media_channel', 'not_null', count(*)
    FROM curated_social_media WHERE media_channel IS NULL
    UNION ALL SELECT 'social_media', 'complaint_id', 'unique', count(complaint_id)
    FROM (SELECT complaint_id FROM curated_social_media GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'website_complaint_forms', 'request_id', 'not_null', count(*)
    FROM curated_web_forms WHERE request_id IS NULL
    UNION ALL SELECT 'website_complaint_forms', 'customer_id', 'not_null', count(*)
    FROM curated_web_forms WHERE customer_id IS NULL
    UNION ALL SELECT 'website_complaint_forms', 'agent_id', 'not_null', count(*)
    FROM curated_web_forms WHERE agent_id IS NULL
    UNION ALL SELECT 'website_complaint_forms', 'complaint_category', 'not_null', count(*)
    FROM curated_web_forms WHERE complaint_category IS NULL
    UNION ALL SELECT 'website_complaint_forms', 'request_id', 'unique', count(request_id)
    FROM (SELECT request_id FROM curated_web_forms GROUP BY ALL HAVING count(*) > 1)
) AS results(table_name, column_name, check_name, failures)
