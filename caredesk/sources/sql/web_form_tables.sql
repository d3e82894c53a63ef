SELECT DISTINCT table_schema, table_name
FROM web_db_tables
WHERE table_schema = 'support' AND table_name LIKE 'web_form_request_%'
