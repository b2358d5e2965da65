"""Readers and writers: Parquet tables, headed CSV and JDBC sources."""
