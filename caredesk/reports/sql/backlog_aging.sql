SELECT agent_id, count(*) AS open_complaints,
       count(*) FILTER (age BETWEEN 1 AND 7) AS days_1_7,
       count(*) FILTER (age BETWEEN 8 AND 30) AS days_8_30,
       count(*) FILTER (age BETWEEN 31 AND 90) AS days_31_90,
       count(*) FILTER (age > 90) AS days_over_90,
       min(request_date) AS oldest_request,
       first(channel ORDER BY request_date, channel) AS oldest_channel,
       first(complaint_id ORDER BY request_date, channel, complaint_id) AS oldest_complaint_id
FROM (SELECT *, DATE '2025-12-01' - CAST(request_date AS DATE) AS age FROM current_complaints)
WHERE age >= 1 AND (resolution_date IS NULL OR resolution_date >= '2025-12-01')
GROUP BY agent_id
