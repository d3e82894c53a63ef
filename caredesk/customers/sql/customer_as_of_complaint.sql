SELECT channel, complaint_id, customer_id, request_date, known_since, email, address,
       if(known_since IS NULL, NULL, age_band(age) || '_' || tenure_band(days)) AS segment_then
FROM (
    SELECT complaint.*, load_timestamp AS known_since, email, address,
           year(request_date) - year(date_of_birth) AS age,
           CAST(request_date AS DATE) - signup_date AS days
    FROM current_complaints AS complaint
    LEFT JOIN customer_loads AS known
        ON known.customer_id = complaint.customer_id AND load_timestamp <= request_date
    QUALIFY row_number() OVER (PARTITION BY channel, complaint_id ORDER BY load_timestamp DESC) = 1
)
