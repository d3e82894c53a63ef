SELECT DISTINCT * EXCLUDE (source_file, ingestion_timestamp, load_timestamp) FROM call_logs_raw
