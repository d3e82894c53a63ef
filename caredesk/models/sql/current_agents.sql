SELECT id AS agent_id, proper_case(name) AS agent_name, experience, state
FROM agents_raw
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY load_timestamp DESC, name DESC, experience DESC, state DESC
) = 1
