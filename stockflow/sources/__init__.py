"""Readers and writers for the stock, order and sales tables."""

from stockflow.sources.tables import (
    SCHEMAS,
    TABLE_NAMES,
    StockTables,
    load_tables,
    read_csv,
    read_table,
    table_path,
    write_csv,
)

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "StockTables",
    "load_tables",
    "read_csv",
    "read_table",
    "table_path",
    "write_csv",
]
