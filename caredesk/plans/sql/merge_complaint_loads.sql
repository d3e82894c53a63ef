WITH batch_versions AS (
    SELECT *, if(loaded_at >= '2025-11-01', 3, if(loaded_at >= '2025-09-01', 2, 1)) AS batch,
           json_array(
               customer_id, agent_id, complaint_category,
               request_date, resolution_date, resolution_status
           ) AS content
    FROM complaint_rows
    WHERE complaint_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY channel, complaint_id, batch ORDER BY precedence) = 1
), compared AS (
    SELECT *, content <> lag(content) OVER (PARTITION BY channel, complaint_id ORDER BY batch)
               AS changed
    FROM batch_versions
)
SELECT channel, complaint_id, customer_id, agent_id, complaint_category,
       request_date, resolution_date, resolution_status,
       min(batch) OVER complaint AS first_batch, count(*) FILTER (changed) OVER complaint AS changes
FROM compared
WINDOW complaint AS (PARTITION BY channel, complaint_id)
QUALIFY batch = max(batch) OVER complaint
