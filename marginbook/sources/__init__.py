"""Readers and writers for CSV files, Parquet folders and published tables."""
