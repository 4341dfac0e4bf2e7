"""Readers and writers: Parquet tables, CSV files and landed feed lines."""
