WITH RECURSIVE links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM current_customers AS a JOIN current_customers AS b ON folded(a.email) = folded(b.email)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM current_customers AS a JOIN current_customers AS b
        ON folded(a.name) = folded(b.name) AND a.date_of_birth = b.date_of_birth
), reach AS (
    SELECT customer_id, customer_id AS reached FROM current_customers
    UNION
    SELECT customer_id, there FROM reach JOIN links ON reached = here
)
SELECT customer_id, min(reached) AS cluster_id,
       count(*) OVER (PARTITION BY min(reached)) AS cluster_size
FROM reach
GROUP BY customer_id
