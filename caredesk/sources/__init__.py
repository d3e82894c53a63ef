"""Readers for external sources: buckets, databases, the staging area and loaded tables."""
