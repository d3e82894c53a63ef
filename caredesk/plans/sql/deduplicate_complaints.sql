SELECT channel, complaint_id, customer_id, agent_id, complaint_category,
       request_date, resolution_date, resolution_status,
       count(*) OVER (PARTITION BY channel, complaint_id) AS deliveries, loaded_at AS last_loaded
FROM complaint_rows
WHERE complaint_id IS NOT NULL
QUALIFY precedence = 1
