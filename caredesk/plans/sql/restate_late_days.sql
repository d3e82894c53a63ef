WITH earlier AS (
    SELECT * FROM complaint_rows
    WHERE complaint_id IS NOT NULL AND (loaded_at IS NULL OR loaded_at < '2025-11-24')
    QUALIFY row_number() OVER (PARTITION BY channel, complaint_id ORDER BY precedence) = 1
)
SELECT CAST(request_date AS DATE) AS request_day, channel,
       count(*) FILTER (NOT is_later) AS total_before,
       count(*) FILTER (is_later) AS total_after,
       count(resolution_date) FILTER (NOT is_later) AS resolved_before,
       count(resolution_date) FILTER (is_later) AS resolved_after
FROM (SELECT *, false AS is_later FROM earlier UNION ALL SELECT *, true FROM current_complaints)
GROUP BY ALL
HAVING total_before <> total_after OR resolved_before <> resolved_after
