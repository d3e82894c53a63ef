CASE
    WHEN regexp_full_match($1, '\d+') THEN make_timestamp(CASE
        WHEN length(ltrim($1, '0')) <= 11 THEN TRY_CAST($1 AS BIGINT) * 1000000
        WHEN length(ltrim($1, '0')) <= 14 THEN TRY_CAST($1 AS BIGINT) * 1000
        WHEN length(ltrim($1, '0')) <= 17 THEN TRY_CAST($1 AS BIGINT)
        ELSE TRY_CAST($1 AS BIGINT) // 1000
    END)
    ELSE read_time($1)
END
