WITH waits AS (
    SELECT channel, coalesce(resolution_date < '2025-12-01', false) AS done,
           if(done, hours, date_diff('hour', request_date, TIMESTAMP '2025-12-01')) AS waited
    FROM current_complaints
    WHERE request_date < '2025-12-01'
      AND (resolution_date IS NULL OR resolution_date >= request_date)
), steps AS (
    SELECT channel, hours, count(*) AS waiting,
           count(*) FILTER (done AND waited = hours) AS resolved
    FROM (SELECT DISTINCT channel, waited AS hours FROM waits WHERE done)
    JOIN waits USING (channel)
    WHERE waited >= hours
    GROUP BY ALL
)
SELECT *, 1 - product(1 - resolved / waiting) OVER (PARTITION BY channel ORDER BY hours) AS share
FROM steps
