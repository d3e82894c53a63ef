SELECT complaint_id, customer_id, request_date AS posted_at, min(call_start_time) AS first_call_at
FROM curated_social_media JOIN curated_call_logs USING (customer_id)
WHERE complaint_id IS NOT NULL
  AND call_start_time BETWEEN request_date AND request_date + INTERVAL 24 HOURS
GROUP BY ALL
