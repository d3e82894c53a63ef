SELECT CAST(CAST(request_date AS DATE) AS TIMESTAMP) AS request_day, channel,
       count(*) AS total_complaints, count(resolution_date) AS total_resolved,
       avg(hours) AS avg_resolution_hours, count(*) - count(resolution_date) AS total_unresolved
FROM complaint_rows
GROUP BY ALL
