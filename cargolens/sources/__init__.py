"""Readers and writers: parquet table folders, the CSV feed, CSV exports, JDBC."""
