"""Readers and writers: Parquet tables, text, JSON, JDBC, sequence files, topic records."""
