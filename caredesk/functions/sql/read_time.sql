CASE
    WHEN $1 NOT LIKE '0000%' AND regexp_full_match($1, '\d{4}-\d\d-\d\d'
        || '([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?')
    THEN TRY_CAST(left(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', ''), 26) AS TIMESTAMP)
END
