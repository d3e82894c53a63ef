"""Multi-step jobs that modify the warehouse: ingest, load, rebuild, merge and restate."""
