"""Readers and writers: parquet tables, CSV files, JDBC databases and the warehouse."""
