"""Readers and writers for Parquet tables, CSV files, stored tables and run reports."""
