"""Readers and writers: files, catalog tables, JDBC, key ranges, incremental state."""
