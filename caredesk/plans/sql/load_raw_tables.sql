SELECT feed, count(DISTINCT stage_path) AS files_loaded, count(stage_path) AS rows_loaded,
       CAST(0 AS BIGINT) AS rows_reloaded, count(stage_path) AS raw_rows
FROM unnest([
    'customers', 'agents', 'call_center_logs', 'social_media', 'website_complaints'
]) AS feeds(feed)
LEFT JOIN staged_documents USING (feed)
GROUP BY feed
