SELECT channel, complaint_id, customer_id, agent_id,
       if(channel = 'call_center', complaint_category, proper_case(complaint_category))
           AS complaint_category,
       request_date, resolution_date, resolution_status
FROM complaint_rows
