"""Readers for the raw tables and restart-safe writers for job outputs."""

from shoplens.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
