WITH posts AS (
    SELECT folded(media_channel) AS platform, folded(resolution_status) AS status
    FROM social_media_raw
    WHERE complaint_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY complaint_id
        ORDER BY read_stamp(load_timestamp) DESC, customer_id DESC, complaint_category DESC,
                 agent_id DESC, request_date DESC, resolution_date DESC, resolution_status DESC,
                 media_channel DESC
    ) = 1
)
SELECT platform, count(*) AS complaints,
       count(*) FILTER (status = 'resolved') AS resolved,
       count(*) FILTER (status = 'in-progress') AS in_progress,
       count(*) FILTER (status = 'backlog') AS backlog,
       count(*) FILTER (status = 'blocked') AS blocked,
       complaints - resolved - in_progress - backlog - blocked AS other_status,
       count(*) / (SELECT count(*) FROM posts) AS share
FROM posts
GROUP BY platform
