WITH spans AS (
    SELECT channel, CAST(request_date AS DATE) AS opens,
           CAST(if(resolution_date < request_date, request_date, resolution_date) AS DATE)
               AS closes,
           greatest(opens, closes) AS last_day
    FROM current_complaints
    WHERE request_date IS NOT NULL
), calendar AS (
    SELECT channel, unnest((
        SELECT days_spanned(day) FROM (SELECT unnest([opens, last_day]) AS day FROM spans)
    )) AS backlog_day
    FROM channel_names
)
SELECT channel, backlog_day,
       count(*) FILTER (opens = backlog_day) AS opened,
       count(*) FILTER (closes = backlog_day) AS closed,
       count(*) FILTER (opens <= backlog_day AND (closes IS NULL OR closes > backlog_day))
           AS open_at_end
FROM calendar LEFT JOIN spans USING (channel)
GROUP BY ALL
