SELECT *, failures = 0 AS passed
FROM (
    SELECT 'fct_all_complaints', 'complaint_id', 'not_null', count(*)
    FROM fct_all_complaints WHERE complaint_id IS NULL
    UNION ALL SELECT 'fct_all_complaints', 'channel', 'not_null', count(*)
    FROM fct_all_complaints WHERE channel IS NULL
    UNION ALL SELECT 'fct_all_complaints', 'customer_id', 'not_null', count(*)
    FROM fct_all_complaints WHERE customer_id IS NULL
    UNION ALL SELECT 'fct_all_complaints', 'agent_id', 'not_null', count(*)
    FROM fct_all_complaints WHERE agent_id IS NULL
    UNION ALL SELECT 'dim_customers', 'customer_id', 'not_null', count(*)
    FROM dim_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'dim_customers', 'customer_id', 'unique', count(customer_id)
    FROM (SELECT customer_id FROM dim_customers GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_agents', 'agent_id', 'not_null', count(*)
    FROM dim_agents WHERE agent_id IS NULL
    UNION ALL SELECT 'dim_agents', 'agent_id', 'unique', count(agent_id)
    FROM (SELECT agent_id FROM dim_agents GROUP BY ALL HAVING count(*) > 1)
) AS results(table_name, column_name, check_name, failures)
