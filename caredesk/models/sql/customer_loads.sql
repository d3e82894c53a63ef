-- The winning row of each customer and load time.
SELECT * REPLACE (read_date(date_of_birth) AS date_of_birth, read_date(signup_date) AS signup_date)
FROM customers_raw AS stored
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, load_timestamp
    ORDER BY name DESC, email DESC, gender DESC,
             stored.date_of_birth DESC, stored.signup_date DESC, address DESC
) = 1
