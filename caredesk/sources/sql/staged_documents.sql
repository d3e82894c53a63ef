SELECT stage_path, row_no, split_part(stage_path, '/', 1) AS feed,
       CAST(if(json_valid(data) AND regexp_matches(data, '^\s*\{'), data, '{}') AS JSON) AS document
FROM stage_rows
WHERE regexp_full_match(
    stage_path,
    '(?s)(customers|agents|call_center_logs|social_media|website_complaints)/.*/.*\.parquet'
)
