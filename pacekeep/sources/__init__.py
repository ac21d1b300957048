"""Declared schemas, readers and writers for the raw exports and the marts."""

from pacekeep.sources.schemas import RAW_SCHEMAS, SESSION_COLUMNS
from pacekeep.sources.io import (
    materialize,
    read_export_csv,
    read_raw_csv,
    read_table,
    read_tables,
    shared_dir,
    write_raw_csv,
    write_table,
    write_tables,
)
from pacekeep.sources.sheet import normalize_sheet, sheet_columns

__all__ = [
    "materialize",
    "read_export_csv",
    "write_tables",
    "RAW_SCHEMAS",
    "SESSION_COLUMNS",
    "normalize_sheet",
    "read_raw_csv",
    "read_table",
    "read_tables",
    "sheet_columns",
    "shared_dir",
    "write_raw_csv",
    "write_table",
]
