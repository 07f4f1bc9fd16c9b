"""Explicit schemas, readers and writers for the service's tables."""

from inkwell.sources.tables import SCHEMAS, read_table, read_stream, Tables

__all__ = ["SCHEMAS", "read_table", "read_stream", "Tables"]
