SELECT written.channel, written.complaint_id, customer_id, count(*) AS calls,
       min(phoned.request_date) AS first_call, max(phoned.request_date) AS last_call
FROM current_complaints AS written JOIN current_complaints AS phoned USING (customer_id)
WHERE written.channel <> 'call_center' AND phoned.channel = 'call_center'
  AND phoned.request_date >= written.request_date
  AND (written.resolution_date IS NULL OR phoned.request_date < written.resolution_date)
GROUP BY ALL
