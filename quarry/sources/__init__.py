"""Readers and writers: Parquet tables, text and delimited files, JSON lines,
catalog tables and broker-style message frames."""
