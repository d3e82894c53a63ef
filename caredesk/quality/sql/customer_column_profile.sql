SELECT column_name, count(uses) AS total_rows, count(uses) - count(value) AS null_rows,
       count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
       count(DISTINCT value) AS distinct_values,
       max(length(value)) AS max_length,
       first(value ORDER BY uses DESC, value) AS top_value,
       coalesce(max(uses), 0) AS top_count
FROM unnest([
    'customer_id', 'name', 'email', 'gender', 'date_of_birth', 'signup_date', 'address'
]) AS profiled(column_name)
LEFT JOIN (
    SELECT column_name, value, count(value) OVER (PARTITION BY column_name, value) AS uses
    FROM customers_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        customer_id, name, email, gender, date_of_birth, signup_date, address
    ))
) USING (column_name)
GROUP BY ALL
