SELECT channel, category, complaints,
       sorted[(50 * complaints + 99) // 100] AS p50_hours,
       sorted[(90 * complaints + 99) // 100] AS p90_hours,
       sorted[(99 * complaints + 99) // 100] AS p99_hours,
       sorted[complaints] AS max_hours,
       in_time / complaints AS share_within_24h
FROM (
    SELECT channel, category, count(*) AS complaints, list(hours ORDER BY hours) AS sorted,
           count(*) FILTER (hours <= 24) AS in_time
    FROM current_complaints
    WHERE hours IS NOT NULL
    GROUP BY ALL
)
