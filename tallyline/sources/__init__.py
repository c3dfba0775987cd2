"""Readers that turn landed tables into typed DataFrames."""

from tallyline.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
