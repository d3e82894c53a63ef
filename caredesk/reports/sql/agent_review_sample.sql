SELECT channel, complaint_id, agent_id,
       CAST(row_number() OVER (
           PARTITION BY agent_id ORDER BY sha256('2025-12:' || channel || ':' || complaint_id)
       ) AS INT) AS draw_no,
       count(*) OVER (PARTITION BY agent_id) AS population,
       population / least(population, 5) AS weight
FROM current_complaints
WHERE resolution_date IS NOT NULL AND agent_id IS NOT NULL
QUALIFY draw_no <= 5
