SELECT CAST(3 - grouping(request_month) - grouping(channel) - grouping(category) AS INT) AS depth,
       request_month, channel, category,
       count(*) AS complaints, count(resolution_date) AS resolved,
       count(DISTINCT customer_id) AS customers, avg(hours) AS avg_resolution_hours
FROM (SELECT *, month_start(request_date) AS request_month FROM current_complaints)
GROUP BY ROLLUP (request_month, channel, category)
