SELECT from_channel, to_channel, count(*) AS transitions, count(DISTINCT customer_id) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share,
       avg(date_diff('microsecond', request_date, next_request)) / 3.6e9 AS avg_gap_hours
FROM (
    SELECT customer_id, channel AS from_channel, request_date,
           lead(channel, 1, 'none') OVER in_order AS to_channel,
           lead(request_date) OVER in_order AS next_request
    FROM current_complaints
    WHERE customer_id IS NOT NULL AND request_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY request_date, channel, complaint_id)
)
GROUP BY from_channel, to_channel
