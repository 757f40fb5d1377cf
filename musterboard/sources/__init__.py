"""Readers and writers: Parquet tables, CSV week snapshots and table versions."""
