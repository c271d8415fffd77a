"""Parquet storage for job output, on any file system that Spark supports."""
