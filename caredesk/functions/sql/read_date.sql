CAST(read_time($1) AS DATE)
