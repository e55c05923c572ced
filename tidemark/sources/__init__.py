"""Readers: named tables, the producer's manifest, landing-area listings,
landed Parquet files and the warehouse catalog."""

from tidemark.sources.tables import read_table, read_tables

__all__ = ["read_table", "read_tables"]
