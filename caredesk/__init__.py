"""Spark-based complaint analytics for a support desk, from ingestion to reporting."""
