"""Readers and writers for delimited files, Parquet tables and tables that are updated in place."""
