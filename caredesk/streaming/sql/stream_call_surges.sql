SELECT window_start, category, count(*) AS calls,
       CAST(sum(count(*)) OVER (PARTITION BY window_start) AS BIGINT) AS window_calls
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTES, request_date) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start,
           category
    FROM complaint_rows
    WHERE channel = 'call_center' AND request_date IS NOT NULL
)
GROUP BY window_start, category
QUALIFY category IS NOT NULL AND calls >= 3 AND calls > window_calls / 2
