"""Readers and writers: Parquet tables, JSON lines, payment drop files, CSV, JDBC and the silver store."""
