"""Readers for stored tables, feed tables and landed JSON lines."""

from skyledger.sources.tables import read_table, read_tables, stream_table, table_path

__all__ = ["read_table", "read_tables", "stream_table", "table_path"]
