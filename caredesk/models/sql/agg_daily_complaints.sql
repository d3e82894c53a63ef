SELECT request_day, channel,
       count(*) AS total_complaints,
       count(resolution_date) AS total_resolved,
       avg(resolution_hours) AS avg_resolution_hours,
       total_complaints - total_resolved AS total_unresolved
FROM fct_all_complaints
GROUP BY request_day, channel
