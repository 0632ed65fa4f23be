"""Readers and writers: Parquet tables with declared schemas, CSV exports, partitioned ingest."""
