"""Table sources: declared schemas and readers."""

from shelfwise.sources.schemas import BASE_TABLES, DATE_COLUMNS, DECLARED_KEYS, SCHEMAS
from shelfwise.sources.tables import RetailTables, conform, read_table, star_load, table_path

__all__ = [
    "BASE_TABLES", "DATE_COLUMNS", "DECLARED_KEYS", "SCHEMAS",
    "RetailTables", "conform", "read_table", "star_load", "table_path",
]
