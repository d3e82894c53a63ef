WITH contacts AS (
    SELECT *, row_number() OVER in_order AS contact_no,
           coalesce(request_date > lag(request_date) OVER in_order + INTERVAL 72 HOURS, true)
               AS opens
    FROM current_complaints
    WHERE customer_id IS NOT NULL AND request_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY request_date, channel, complaint_id)
)
SELECT customer_id, episode_no, min(request_date) AS started_at, max(request_date) AS ended_at,
       arg_min(channel, contact_no) AS first_channel, arg_max(channel, contact_no) AS last_channel,
       count(*) AS complaints, count(DISTINCT channel) AS channels,
       count(*) - count(resolution_date) AS unresolved
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY contact_no)
               AS episode_no
    FROM contacts
)
GROUP BY ALL
