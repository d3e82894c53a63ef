SELECT *,
       date_of_birth IS NOT NULL AND read_time(date_of_birth) IS NULL
       OR signup_date IS NOT NULL AND read_time(signup_date) IS NULL AS unreadable
FROM customers_raw
