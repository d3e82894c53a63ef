SELECT channel, column_name, raw_value, count(*) AS lost_rows,
       count(DISTINCT coalesce(source_file, source_table)) AS sources
FROM (
    SELECT 'social_media' AS channel, * FROM social_media_raw
    UNION ALL BY NAME
    SELECT 'website' AS channel, * FROM web_forms_raw
) UNPIVOT (raw_value FOR column_name IN (
    request_date, resolution_date, generation_date, ingestion_timestamp, load_timestamp
))
WHERE raw_value <> ''
  AND if(column_name LIKE '%timestamp', read_stamp(raw_value), read_time(raw_value)) IS NULL
GROUP BY ALL
