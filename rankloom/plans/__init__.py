"""Predefined analyses over a folder of Parquet tables.

Each analysis takes ``(spark, folder)`` and returns a DataFrame. Any persisted output is written to a new
subfolder of the shared checkpoint folder; the jobs in ``rankloom.jobs`` take an output path instead. The
``*_sql`` modules contain equivalent DuckDB queries that the tests use as reference implementations.
"""
