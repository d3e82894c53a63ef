SELECT table_name, row_number() OVER (ORDER BY table_name) AS read_order,
       count(web_db_rows.table_name) AS row_count
FROM web_form_tables LEFT JOIN web_db_rows USING (table_schema, table_name)
GROUP BY table_name
