SELECT request_id, customer_id, complaint_category, agent_id, request_date, resolution_date,
       resolution_status, generation_date, table_name AS source_table,
       TIMESTAMP '2025-12-01' AS ingestion_timestamp, TIMESTAMP '2025-12-01' AS load_timestamp
FROM web_db_rows JOIN web_form_tables USING (table_schema, table_name)
