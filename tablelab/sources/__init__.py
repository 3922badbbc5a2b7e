"""Readers and writers for the tables the jobs consume and produce."""

from tablelab.sources.tables import SCHEMAS, read_table, write_table

__all__ = ["SCHEMAS", "read_table", "write_table"]
