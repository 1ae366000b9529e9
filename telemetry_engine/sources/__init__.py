"""Readers and writers: Bronze JSON, the athlete list, Parquet tables, topics."""
from telemetry_engine.sources.tables import read_silver, read_table

__all__ = [
    "read_silver",
    "read_table",
]
