WITH strict_keys(feed, source_key, kind) AS (
    VALUES ('agents', 'iD', 'number'),
           ('call_center_logs', 'Unnamed: 0', 'number'),
           ('call_center_logs', 'agent ID', 'number'),
           ('social_media', 'agent ID', 'number'),
           ('website_complaints', 'agent ID', 'number'),
           ('customers', 'DATE of biRTH', 'time'),
           ('customers', 'signup_date', 'time'),
           ('call_center_logs', 'callLogsGenerationDate', 'time'),
           ('call_center_logs', 'call_start_time', 'stamp'),
           ('call_center_logs', 'call_end_time', 'stamp')
), judged AS (
    SELECT feed, source_key, stage_path, document ->> ('/' || source_key) AS value,
           value IS NOT NULL AND CASE kind
               WHEN 'number' THEN read_number(value) IS NULL
               WHEN 'time' THEN read_time(value) IS NULL
               ELSE read_stamp(value) IS NULL
           END AS unreadable
    FROM strict_keys LEFT JOIN staged_documents USING (feed)
)
SELECT feed, source_key, count(value) AS filled_values,
       count(*) FILTER (unreadable) AS unreadable_values,
       count(DISTINCT stage_path) FILTER (unreadable) AS affected_files,
       min(stage_path) FILTER (unreadable) AS first_path,
       min(value) FILTER (unreadable) AS example_value
FROM judged
GROUP BY ALL
