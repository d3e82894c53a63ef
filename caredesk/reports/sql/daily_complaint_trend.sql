WITH dated AS (
    SELECT channel, complaint_id, CAST(request_date AS DATE) AS request_day FROM current_complaints
), calendar AS (
    SELECT channel, unnest((SELECT days_spanned(request_day) FROM dated)) AS request_day
    FROM channel_names
), daily AS (
    SELECT channel, request_day, count(complaint_id) AS complaints
    FROM calendar LEFT JOIN dated USING (channel, request_day)
    GROUP BY ALL
)
SELECT *, avg(complaints) OVER (by_day ROWS 6 PRECEDING) AS avg_7d,
       complaints - lag(complaints, 7) OVER by_day AS change_vs_last_week,
       CAST(sum(complaints) OVER by_day AS BIGINT) AS running_total
FROM daily
WINDOW by_day AS (PARTITION BY channel ORDER BY request_day)
