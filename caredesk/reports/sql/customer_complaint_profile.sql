WITH favourites AS (
    SELECT customer_id, category AS top_category
    FROM current_complaints
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
)
SELECT customer_id,
       count(*) FILTER (channel = 'call_center') AS calls,
       count(*) FILTER (channel = 'social_media') AS social_posts,
       count(*) FILTER (channel = 'website') AS web_forms,
       count(channel) - count(resolution_date) AS unresolved,
       min(request_date) AS first_request, max(request_date) AS last_request,
       DATE '2025-12-01' - CAST(last_request AS DATE) AS days_since_last,
       avg(hours) AS avg_resolution_hours, top_category
FROM current_customers
LEFT JOIN current_complaints USING (customer_id)
LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id, top_category
