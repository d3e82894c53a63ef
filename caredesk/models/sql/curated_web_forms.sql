SELECT request_id, customer_id, agent_id, resolution_status,
       CAST(NULL AS VARCHAR) AS source_file,
       proper_case(complaint_category) AS complaint_category,
       read_time(request_date) AS request_date,
       read_time(resolution_date) AS resolution_date,
       read_date(generation_date) AS webform_generation_date,
       read_stamp(ingestion_timestamp) AS ingestion_timestamp,
       read_stamp(load_timestamp) AS load_timestamp
FROM web_forms_raw
