SELECT id AS agent_id, experience, state, name AS agent_name
FROM curated_agents
