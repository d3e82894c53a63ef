SELECT channel,
       count(precedence) AS raw_rows,
       raw_rows - count(complaint_id) AS null_id_rows,
       count(DISTINCT complaint_id) AS distinct_complaints,
       raw_rows - null_id_rows - distinct_complaints AS repeated_rows,
       coalesce(any_value(fact.row_count), 0) AS fact_rows,
       fact_rows - raw_rows AS added_by_joins
FROM channel_names
LEFT JOIN complaint_rows USING (channel)
LEFT JOIN (SELECT channel, count(*) AS row_count FROM fct_all_complaints GROUP BY ALL) AS fact
    USING (channel)
GROUP BY channel
