SELECT reference_kind, missing_id, count(*) AS complaints, count(DISTINCT channel) AS channels,
       min(request_date) AS first_request, max(request_date) AS last_request, near_match
FROM (
    SELECT 'customer' AS reference_kind, customer_id AS missing_id, channel, request_date,
           EXISTS (
               SELECT 1 FROM customers_raw AS known
               WHERE folded(known.customer_id) = folded(complaint.customer_id)
           ) AS near_match
    FROM current_complaints AS complaint ANTI JOIN customers_raw USING (customer_id)
    UNION ALL
    SELECT 'agent', CAST(agent_id AS VARCHAR), channel, request_date, false
    FROM current_complaints ANTI JOIN agents_raw ON agent_id = id
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
