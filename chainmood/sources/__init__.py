"""Readers and writers: vendor CSV files, Parquet tables and CSV exports."""
