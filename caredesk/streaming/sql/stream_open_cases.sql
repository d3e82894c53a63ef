SELECT channel, complaint_id, customer_id, agent_id, resolution_status, request_date,
       count(resolution_date) OVER (PARTITION BY channel, complaint_id) > 0 AS was_resolved
FROM complaint_rows
WHERE channel <> 'call_center' AND complaint_id IS NOT NULL
QUALIFY precedence = 1 AND resolution_date IS NULL
