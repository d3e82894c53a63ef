SELECT complaint_category, record_id, agent_id, call_id,
       read_date(generation_date) AS call_logs_generation_date,
       read_stamp(call_end_time) AS call_end_time,
       read_stamp(call_start_time) AS call_start_time,
       customer_id, resolution_status, source_file, ingestion_timestamp, load_timestamp
FROM call_logs_raw
