SELECT channel, status, count(*) AS complaints, count(resolution_date) AS with_resolution,
       count(*) FILTER (
           status = 'resolved' AND resolution_date IS NULL
           OR status <> 'resolved' AND resolution_date IS NOT NULL
       ) AS conflicts,
       count(*) FILTER (resolution_date < request_date) AS resolved_before_request
FROM (SELECT *, folded(resolution_status) AS status FROM current_complaints)
GROUP BY ALL
