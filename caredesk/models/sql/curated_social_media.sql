SELECT complaint_id, customer_id, agent_id, media_channel, resolution_status, source_file,
       proper_case(complaint_category) AS complaint_category,
       read_time(request_date) AS request_date,
       read_time(resolution_date) AS resolution_date,
       read_date(generation_date) AS complaint_generation_date,
       read_stamp(ingestion_timestamp) AS ingestion_timestamp,
       read_stamp(load_timestamp) AS load_timestamp
FROM social_media_raw
