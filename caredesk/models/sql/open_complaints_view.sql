SELECT complaint_id, customer_id, customer_name, customer_email, customer_segment,
       agent_id, agent_name, complaint_category, request_date, resolution_status
FROM fct_all_complaints
WHERE channel = 'website' AND NOT resolved_flag
