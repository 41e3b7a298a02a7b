"""Readers for the landing directory, Parquet files, CSV reports and table exports."""
