"""Streaming queries that keep tables up to date as rows arrive.

Records can arrive weeks late and must still be processed, so these streams use no watermarks.
"""
