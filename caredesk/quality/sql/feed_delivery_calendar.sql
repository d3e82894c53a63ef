WITH loads AS (
    SELECT channel, source, CAST(loaded_at AS DATE) AS load_day,
           load_day > min(load_day) OVER (PARTITION BY channel, source) AS seen_before
    FROM complaint_rows
    WHERE loaded_at IS NOT NULL
), calendar AS (
    SELECT channel, unnest((SELECT days_spanned(load_day) FROM loads)) AS load_day
    FROM channel_names
)
SELECT channel, load_day, count(source) AS rows_loaded, count(DISTINCT source) AS sources,
       count(DISTINCT source) FILTER (seen_before) AS repeated_sources,
       load_day - max(max(loads.load_day)) OVER (PARTITION BY channel ORDER BY load_day)
           AS days_silent
FROM calendar LEFT JOIN loads USING (channel, load_day)
GROUP BY channel, load_day
