WITH calls AS (
    SELECT (isodow(request_date) - 1) * 24 + hour(request_date) AS slot, complaint_id,
           CASE WHEN resolution_date >= request_date
               THEN date_diff('microsecond', request_date, resolution_date) / 1e6
           END AS seconds
    FROM current_complaints
    WHERE channel = 'call_center'
)
SELECT CAST(slot // 24 + 1 AS INT) AS day_of_week,
       CAST(slot - slot // 24 * 24 AS INT) AS hour_of_day,
       count(complaint_id) AS calls, count(seconds) AS timed_calls, avg(seconds) AS avg_seconds
FROM range(168) AS week(slot) LEFT JOIN calls USING (slot)
GROUP BY slot
