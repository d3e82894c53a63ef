WITH calls AS (
    SELECT request_date AS began, resolution_date AS ended
    FROM current_complaints
    WHERE channel = 'call_center' AND resolution_date > request_date
), instants AS (
    SELECT instant, starting, count(*) AS in_progress
    FROM (SELECT began AS instant, count(*) AS starting FROM calls GROUP BY ALL)
    JOIN calls ON began <= instant AND instant < ended
    GROUP BY ALL
)
SELECT CAST(instant AS DATE) AS call_day, CAST(sum(starting) AS BIGINT) AS calls_started,
       max(in_progress) AS peak_calls, first(instant ORDER BY in_progress DESC, instant) AS peak_at
FROM instants
GROUP BY ALL
