SELECT signup_month,
       CAST(date_diff('month', signup_month, request_date) AS INT) AS months_since_signup,
       cohort_size, count(*) AS complaints, count(DISTINCT customer_id) AS complainants,
       complainants / cohort_size AS complainant_share
FROM (
    SELECT customer_id, month_start(signup_date) AS signup_month,
           count(*) OVER (PARTITION BY signup_month) AS cohort_size
    FROM current_customers
)
JOIN current_complaints USING (customer_id)
WHERE signup_month IS NOT NULL AND request_date IS NOT NULL
GROUP BY signup_month, months_since_signup, cohort_size
