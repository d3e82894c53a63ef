-- `levenshtein` counts bytes, so each pair is first respelled with one byte per code point.
WITH pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, date_of_birth,
           folded(a.name) AS name_a, folded(b.name) AS name_b,
           array_to_string(list_distinct(split(name_a || name_b, '')), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda i: chr(CAST(i AS INT))), '')
               AS bytes
    FROM current_customers AS a JOIN current_customers AS b USING (date_of_birth)
    WHERE a.customer_id < b.customer_id
)
SELECT customer_id_a, customer_id_b, date_of_birth,
       CAST(
           levenshtein(translate(name_a, letters, bytes), translate(name_b, letters, bytes)) AS INT
       ) AS name_distance
FROM pairs
WHERE name_distance <= 2
