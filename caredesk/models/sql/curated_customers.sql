SELECT customer_id, name, email, gender,
       read_date(date_of_birth) AS date_of_birth,
       read_date(signup_date) AS signup_date,
       address, source_file,
       epoch_us(ingestion_timestamp) AS ingestion_timestamp,
       load_timestamp
FROM customers_raw
