"""Readers and writers for external data: databases, CSV and Parquet."""
