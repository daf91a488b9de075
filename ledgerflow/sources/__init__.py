"""Readers with declared schemas."""

from ledgerflow.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
