WITH loaded(table_name, id, unreadable, incomplete, other_key, precedence) AS (
    SELECT 'agents_raw', CAST(id AS VARCHAR), false, id IS NULL OR name IS NULL,
           CAST(NULL AS VARCHAR), 1
    FROM agents_raw
    UNION ALL
    SELECT 'customers_raw', customer_id, unreadable,
           (customer_id || name || email || signup_date) IS NULL, email,
           rank() OVER (ORDER BY load_timestamp DESC, name DESC, email DESC)
    FROM judged_customers
    UNION ALL
    SELECT 'call_logs_raw', call_id, unreadable,
           (call_id || record_id || agent_id || customer_id) IS NULL, CAST(record_id AS VARCHAR),
           rank() OVER (ORDER BY load_timestamp DESC, record_id DESC)
    FROM judged_calls
    UNION ALL
    SELECT 'social_media_raw', complaint_id, false,
           (complaint_id || customer_id || agent_id || media_channel) IS NULL, NULL, 1
    FROM social_media_raw
    UNION ALL
    SELECT 'web_forms_raw', request_id, false,
           (request_id || customer_id || agent_id || complaint_category) IS NULL, NULL, 1
    FROM web_forms_raw
), versioned AS (
    SELECT *, CASE
        WHEN unreadable THEN 'unreadable'
        WHEN incomplete THEN 'incomplete'
        WHEN row_number() OVER (
            PARTITION BY table_name, id, unreadable, incomplete ORDER BY precedence
        ) > 1 THEN 'superseded'
    END AS set_aside
    FROM loaded
), judged AS (
    SELECT table_name, CASE
        WHEN set_aside IS NOT NULL THEN set_aside
        WHEN other_key IS NOT NULL
             AND id > min(id) OVER (PARTITION BY table_name, other_key, set_aside) THEN 'clashing'
        ELSE 'kept'
    END AS outcome
    FROM versioned
)
SELECT table_name, count(outcome) AS raw_rows,
       count(*) FILTER (outcome = 'unreadable') AS unreadable_rows,
       count(*) FILTER (outcome = 'incomplete') AS incomplete_rows,
       count(*) FILTER (outcome = 'superseded') AS superseded_rows,
       count(*) FILTER (outcome = 'clashing') AS clashing_rows,
       count(*) FILTER (outcome = 'kept') AS kept_rows
FROM unnest([
    'agents_raw', 'customers_raw', 'call_logs_raw', 'social_media_raw', 'web_forms_raw'
]) AS raw(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
