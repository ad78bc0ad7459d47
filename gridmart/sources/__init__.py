"""Readers with checked schemas, and sinks for full, partition and keyed writes of Parquet tables."""
