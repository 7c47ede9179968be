"""Readers and writers for the formats the jobs ingest and publish."""

from tidewater.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
