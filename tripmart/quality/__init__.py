"""Data quality tests, profiling and other checks. Results are returned as DataFrames."""
