CAST(generate_series(min($1), max($1), INTERVAL 1 DAY) AS DATE[])
