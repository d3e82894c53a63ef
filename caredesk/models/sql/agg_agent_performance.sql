SELECT agent_id, agent_name, agent_experience, agent_state,
       count(*) AS total_complaints,
       count(resolution_date) AS total_resolved,
       avg(resolution_hours) AS avg_resolution_hours,
       count(*) FILTER (resolution_hours <= 24) AS cases_resolved_within_24h
FROM fct_all_complaints
GROUP BY ALL
