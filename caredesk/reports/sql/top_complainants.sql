SELECT request_month,
       CAST(row_number() OVER (in_month ORDER BY complaints DESC, customer_id) AS INT) AS place,
       customer_id, proper_case(name) AS customer_name,
       complaints, complaints / sum(complaints) OVER in_month AS share
FROM (
    SELECT month_start(request_date) AS request_month, customer_id, count(*) AS complaints
    FROM current_complaints
    WHERE request_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN current_customers USING (customer_id)
WINDOW in_month AS (PARTITION BY request_month)
QUALIFY place <= 10
