SELECT agent_id, count(*) AS resolved, count(*) FILTER (returned) AS came_back,
       came_back / resolved AS repeat_rate
FROM (
    SELECT agent_id, EXISTS (
        SELECT 1 FROM current_complaints AS later
        WHERE later.customer_id = closed.customer_id AND later.category = closed.category
          AND (later.channel <> closed.channel OR later.complaint_id <> closed.complaint_id)
          AND later.request_date > closed.resolution_date
          AND later.request_date <= closed.resolution_date + INTERVAL 168 HOURS
    ) AS returned
    FROM current_complaints AS closed
    WHERE customer_id IS NOT NULL AND category IS NOT NULL AND resolution_date IS NOT NULL
)
GROUP BY agent_id
