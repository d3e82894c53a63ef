SELECT channel, lag_days, count(*) AS complaints, max(share) AS cumulative_share
FROM (
    SELECT channel, CAST(arrived_at AS DATE) - CAST(request_date AS DATE) AS lag_days,
           cume_dist() OVER (PARTITION BY channel ORDER BY lag_days) AS share
    FROM current_complaints
    JOIN (
        SELECT channel, complaint_id, min(loaded_at) AS arrived_at FROM complaint_rows GROUP BY ALL
    ) USING (channel, complaint_id)
    WHERE request_date IS NOT NULL AND arrived_at IS NOT NULL
)
GROUP BY ALL
