-- Every loaded complaint row. `precedence` is 1 for the row that wins among those of its id.
SELECT *,
       folded(complaint_category) AS category,
       date_diff('hour', request_date, resolution_date) AS hours
FROM (
    SELECT 'call_center' AS channel, call_id AS complaint_id, customer_id, agent_id,
           complaint_category,
           read_stamp(call_start_time) AS request_date,
           read_stamp(call_end_time) AS resolution_date,
           resolution_status, source_file AS source, load_timestamp AS loaded_at,
           row_number() OVER (
               PARTITION BY call_id
               ORDER BY load_timestamp DESC, record_id DESC, customer_id DESC,
                        complaint_category DESC, agent_id DESC, call_start_time DESC,
                        call_end_time DESC, resolution_status DESC, generation_date DESC
           ) AS precedence
    FROM call_logs_raw
    UNION ALL
    SELECT channel, complaint_id, customer_id, agent_id, complaint_category,
           read_time(request_date), read_time(resolution_date),
           resolution_status, coalesce(source_file, source_table), read_stamp(load_timestamp),
           row_number() OVER (
               PARTITION BY channel, complaint_id
               ORDER BY read_stamp(load_timestamp) DESC, customer_id DESC,
                        complaint_category DESC, agent_id DESC, request_date DESC,
                        resolution_date DESC, resolution_status DESC
           )
    FROM (
        SELECT 'social_media' AS channel, * FROM social_media_raw
        UNION ALL BY NAME
        SELECT 'website' AS channel, request_id AS complaint_id, * FROM web_forms_raw
    )
)
