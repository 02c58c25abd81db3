"""Readers and writers: Parquet tables, the JSON Lines raw layer and catalog tables."""
