"""Readers and writers: Parquet tables, CSV registers, JDBC series, stored snapshots and text."""
