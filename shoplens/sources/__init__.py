"""Reading the raw exports and exposing them as typed, de-duplicated tables."""

from shoplens.sources.raw import read_raw, read_raw_csv, table_path
from shoplens.sources.tables import ShopTables

__all__ = ["read_raw", "read_raw_csv", "table_path", "ShopTables"]
