SELECT age_segment, tenure_segment,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT complaint.customer_id) AS complainants,
       count(complaint_id) AS complaints,
       complaints - count(resolution_date) AS unresolved,
       1000 * complaints / customers AS complaints_per_1000
FROM current_customers LEFT JOIN current_complaints AS complaint USING (customer_id)
GROUP BY age_segment, tenure_segment
