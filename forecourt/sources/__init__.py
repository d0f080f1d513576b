"""Readers and writers for source files, Parquet tables and database tables."""
