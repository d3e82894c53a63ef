"""Data quality checks that gate the layers, and audits for diagnosing data issues."""
