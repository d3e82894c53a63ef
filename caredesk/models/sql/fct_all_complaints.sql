SELECT complaint.*,
       customer_name, email AS customer_email, gender AS customer_gender,
       address AS customer_address, signup_date, date_of_birth, customer_segment,
       agent_name, experience AS agent_experience, state AS agent_state,
       resolution_date IS NOT NULL AS resolved_flag,
       date_diff('hour', request_date, resolution_date) AS resolution_hours,
       CAST(CAST(request_date AS DATE) AS TIMESTAMP) AS request_day
FROM union_channels AS complaint
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_agents USING (agent_id)
