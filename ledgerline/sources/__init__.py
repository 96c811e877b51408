"""Scans of the base tables and sinks for result tables."""

from ledgerline.sources.schemas import TABLE_SCHEMAS
from ledgerline.sources.tables import StarTables, read_table, table_scan, write_table

__all__ = ["TABLE_SCHEMAS", "StarTables", "read_table", "table_scan", "write_table"]
