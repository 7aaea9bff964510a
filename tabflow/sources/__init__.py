"""Readers: stored Parquet tables, the feed inbox (stream or batch) and delimited files."""
