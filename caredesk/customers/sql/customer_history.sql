WITH openings AS (
    SELECT *, json_array(name, email, address) AS details
    FROM customer_loads
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY customer_id ORDER BY load_timestamp)
)
SELECT customer_id, row_number() OVER in_order AS version_no, name, email, address,
       load_timestamp AS valid_from, lead(load_timestamp) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY customer_id ORDER BY load_timestamp)
