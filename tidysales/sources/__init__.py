"""Schemas, readers, writers and the CSV feed parser."""

from tidysales.sources.schemas import (
    CATALOG_ITEMS,
    CLEAN_COLUMNS,
    CLEAN_SALES,
    FEED_HEADER,
    FEED_LINES,
    FEED_ROWS,
    RAW_COLUMNS,
    SHOP_TXNS,
)
from tidysales.sources.sinks import read_table, write_and_reload, write_partitioned, write_table
from tidysales.sources.tables import (
    catalog_in,
    feed_lines_in,
    read_catalog,
    read_clean,
    read_feed_lines,
    read_sales_csv,
    read_shop_txns,
    scan_sales,
    shop_txns_in,
    table_path,
)

__all__ = [
    "CATALOG_ITEMS",
    "CLEAN_COLUMNS",
    "CLEAN_SALES",
    "FEED_HEADER",
    "FEED_LINES",
    "FEED_ROWS",
    "RAW_COLUMNS",
    "SHOP_TXNS",
    "catalog_in",
    "feed_lines_in",
    "read_catalog",
    "read_clean",
    "read_feed_lines",
    "read_sales_csv",
    "read_shop_txns",
    "read_table",
    "scan_sales",
    "shop_txns_in",
    "table_path",
    "write_and_reload",
    "write_partitioned",
    "write_table",
]
