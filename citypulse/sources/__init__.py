"""Readers and writers: landed tables, trip batch files, zone archives,
CSV and Parquet sinks, and incremental loads of published files."""
