"""Readers and writers: fleet tables, text logs, JDBC, partitioned sinks."""

from fleetlens.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
