WITH daily AS (
    SELECT category, CAST(request_date AS DATE) AS request_day, count(*) AS complaints
    FROM current_complaints
    GROUP BY ALL
)
SELECT today.*, avg(earlier.complaints) AS baseline, today.complaints / baseline AS ratio
FROM daily AS today
JOIN daily AS earlier
    ON earlier.category = today.category
    AND today.request_day - earlier.request_day IN (7, 14, 21, 28)
GROUP BY today.category, today.request_day, today.complaints
HAVING count(*) = 4 AND today.complaints >= 5 AND today.complaints > 2 * baseline
