SELECT complaint_id AS call_id, customer_id, agent_id, request_date, resolution_date,
       hours AS resolution_hours, age_segment || '_' || tenure_segment AS customer_segment,
       agent_name, state AS agent_state
FROM complaint_rows
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN current_agents USING (agent_id)
WHERE channel = 'call_center'
