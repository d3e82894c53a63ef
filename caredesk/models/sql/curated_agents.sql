SELECT id, experience, state, ingestion_timestamp, load_timestamp, proper_case(name) AS name
FROM agents_raw
