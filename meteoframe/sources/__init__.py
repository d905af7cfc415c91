"""Readers and writers: Parquet tables, header CSV station files and gzip tar archives."""
