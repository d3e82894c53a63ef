WITH texts AS (
    SELECT stage_path, row_no, channel, channel = 'call_center' AS is_call,
           document ->> id_key AS complaint_id,
           document ->> '/customeR iD' AS customer_id,
           document ->> '/agent ID' AS agent,
           document ->> '/Unnamed: 0' AS record,
           document ->> '/COMPLAINT_catego ry' AS category,
           document ->> request_key AS requested,
           document ->> resolution_key AS resolved,
           document ->> '/resolutionstatus' AS resolution_status,
           document ->> '/callLogsGenerationDate' AS exported,
           document ->> '/load_timestamp' AS loaded
    FROM staged_documents
    JOIN (VALUES
        ('call_center_logs', 'call_center', '/call ID', '/call_start_time', '/call_end_time'),
        ('social_media', 'social_media', '/complaint_id', '/request_date', '/resolution_date'),
        ('website_complaints', 'website', '/request_id', '/request_date', '/resolution_date')
    ) AS feeds(feed, channel, id_key, request_key, resolution_key) USING (feed)
)
SELECT stage_path, row_no, channel, complaint_id, customer_id, read_number(agent) AS agent_id,
       if(is_call, category, proper_case(category)) AS complaint_category,
       if(is_call, read_stamp(requested), read_time(requested)) AS request_date,
       if(is_call, read_stamp(resolved), read_time(resolved)) AS resolution_date,
       resolution_status, read_stamp(loaded) AS load_timestamp
FROM texts
WHERE (agent IS NULL OR agent_id IS NOT NULL)
  AND (NOT is_call OR (
      (record IS NULL OR read_number(record) IS NOT NULL)
      AND (requested IS NULL OR request_date IS NOT NULL)
      AND (resolved IS NULL OR resolution_date IS NOT NULL)
      AND (exported IS NULL OR read_time(exported) IS NOT NULL)
  ))
