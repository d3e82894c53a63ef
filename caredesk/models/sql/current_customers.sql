SELECT *,
       2025 - year(date_of_birth) AS age,
       DATE '2025-12-01' - signup_date AS days_since_signup,
       age_band(age) AS age_segment,
       tenure_band(days_since_signup) AS tenure_segment
FROM customer_loads
QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY customer_id)
