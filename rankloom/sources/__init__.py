"""Readers and writers for Parquet tables, tab-separated files and published results."""
