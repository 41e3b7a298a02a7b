"""Sinks for date-partitioned tables, plain files and the catalog, with data quality checks on write."""
