SELECT customer_id, proper_case(name) AS customer_name, lower(email) AS email,
       gender, address, date_of_birth, signup_date,
       2025 - year(date_of_birth) AS age,
       DATE '2025-12-01' - signup_date AS days_since_signup,
       age_band(age) AS age_segment,
       tenure_band(days_since_signup) AS tenure_segment,
       age_segment || '_' || tenure_segment AS customer_segment
FROM curated_customers
