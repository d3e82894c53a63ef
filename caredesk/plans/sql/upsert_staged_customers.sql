WITH texts AS (
    SELECT stage_path, row_no,
           document ->> '/customer_id' AS customer_id,
           document ->> '/name' AS name,
           document ->> '/email' AS email,
           document ->> '/Gender' AS gender,
           document ->> '/DATE of biRTH' AS born,
           document ->> '/signup_date' AS signed_up,
           document ->> '/address' AS address
    FROM staged_documents
    WHERE feed = 'customers'
), winners AS (
    SELECT customer_id, name, email, gender,
           read_date(born) AS date_of_birth, read_date(signed_up) AS signup_date, address
    FROM texts
    WHERE customer_id IS NOT NULL
      AND (born IS NULL OR date_of_birth IS NOT NULL)
      AND (signed_up IS NULL OR signup_date IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY stage_path DESC, row_no DESC) = 1
), target AS (
    SELECT customer_id, name, email, gender, date_of_birth, signup_date, address
    FROM current_customers
)
SELECT *, 'kept' AS action FROM target ANTI JOIN winners USING (customer_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN target USING (customer_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM winners INTERSECT FROM target)
UNION ALL
SELECT *, 'updated' FROM (FROM winners EXCEPT FROM target) SEMI JOIN target USING (customer_id)
