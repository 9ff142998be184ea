"""Schemas, readers and ingest of the warehouse tables."""

from tripwise.sources.schemas import TABLE_SCHEMAS
from tripwise.sources.tables import TripTables, read_table, table_path

__all__ = ["TABLE_SCHEMAS", "TripTables", "read_table", "table_path"]
