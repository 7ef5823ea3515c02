"""Readers for the landed inputs, as tables and as streams."""

from shopflow.sources.tables import read_table, TABLE_NAMES
from shopflow.sources.streams import read_table_stream

__all__ = ["read_table", "read_table_stream", "TABLE_NAMES"]
