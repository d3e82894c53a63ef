SELECT state,
       CAST(row_number() OVER (
           PARTITION BY state ORDER BY within_24h / complaints DESC, complaints DESC, agent_id
       ) AS INT) AS place,
       agent_id, agent_name, complaints, within_24h, within_24h / complaints AS share_within_24h
FROM (
    SELECT agent_id, count(*) AS complaints, count(*) FILTER (hours <= 24) AS within_24h
    FROM current_complaints
    GROUP BY ALL
)
JOIN current_agents USING (agent_id)
WHERE complaints >= 5
QUALIFY place <= 3
