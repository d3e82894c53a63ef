SELECT *, first(spelling) OVER (PARTITION BY category ORDER BY uses DESC, spelling)
           AS preferred_spelling
FROM (
    SELECT complaint_category AS spelling, category,
           count(*) AS uses, count(DISTINCT channel) AS channels
    FROM complaint_rows
    WHERE category IS NOT NULL
    GROUP BY ALL
)
