SELECT *,
       call_start_time IS NOT NULL AND read_stamp(call_start_time) IS NULL
       OR call_end_time IS NOT NULL AND read_stamp(call_end_time) IS NULL
       OR generation_date IS NOT NULL AND read_time(generation_date) IS NULL AS unreadable
FROM call_logs_raw
