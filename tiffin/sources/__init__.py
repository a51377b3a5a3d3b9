"""Table schemas, readers, the typed catalog load and batch ingestion of raw feeds."""

from tiffin.sources.tables import KEYS, SCHEMAS, LoyaltyTables, read_table, read_tables

__all__ = ["KEYS", "SCHEMAS", "LoyaltyTables", "read_table", "read_tables"]
