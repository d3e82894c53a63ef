SELECT feed, key AS source_key,
       CASE
           WHEN type = 'VARCHAR' THEN 'string'
           WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(type)
       END AS value_type,
       count(*) AS documents, count(DISTINCT stage_path) AS files,
       count(*) / any_value(feed_documents) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY feed) AS feed_documents FROM staged_documents),
     LATERAL json_each(document)
GROUP BY ALL
