"""Readers for the stored tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidysales.sources.schemas import CATALOG_ITEMS, CLEAN_SALES, FEED_LINES, RAW_COLUMNS, SHOP_TXNS
from tidysales.sources.sinks import read_table

# Column names of an exported sales CSV file, in field order.
CSV_HEADER_NAMES = [
    "Transaction ID",
    "Customer ID",
    "Category",
    "Item",
    "Price Per Unit",
    "Quantity",
    "Total Spent",
    "Payment Method",
    "Location",
    "Transaction Date",
    "Discount Applied",
]


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current version of a table that this library wrote, or else plain Parquet files."""
    return read_table(spark, path, schema) or spark.read.schema(schema).parquet(path)


def read_shop_txns(spark: SparkSession, path: str) -> DataFrame:
    """The raw transaction table (12 columns)."""
    return spark.read.schema(SHOP_TXNS).parquet(path)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV export lines, one row per physical line."""
    return spark.read.schema(FEED_LINES).parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The item catalogue."""
    return spark.read.schema(CATALOG_ITEMS).parquet(path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """A clean table written by the cleaning job: its current version."""
    return _stored(spark, path, CLEAN_SALES)


def shop_txns_in(spark: SparkSession, folder: str) -> DataFrame:
    """``shop_txns`` from a folder of Parquet tables."""
    return read_shop_txns(spark, table_path(folder, "shop_txns"))


def feed_lines_in(spark: SparkSession, folder: str) -> DataFrame:
    """``txn_feed_lines`` from a folder of Parquet tables."""
    return read_feed_lines(spark, table_path(folder, "txn_feed_lines"))


def catalog_in(spark: SparkSession, folder: str) -> DataFrame:
    """``catalog_items`` from a folder of Parquet tables."""
    return read_catalog(spark, table_path(folder, "catalog_items"))


def scan_sales(spark: SparkSession, source: str) -> DataFrame:
    """The raw transaction table from a catalog table name or a Parquet path, typed as declared."""
    df = _stored(spark, source, SHOP_TXNS) if "/" in source else spark.table(source)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SHOP_TXNS.fields])


def read_sales_csv(
    spark: SparkSession,
    path: str,
    date_format: str = "yyyy-MM-dd[ HH:mm:ss]",
    true_values: tuple[str, ...] = ("true", "1"),
    false_values: tuple[str, ...] = ("false", "0"),
) -> DataFrame:
    """Exported sales CSV files (header line, 11 fields) as typed raw rows; blanks are NULL.

    Fields are read as text with a declared schema, never inferred, then typed: numbers
    must be numbers, the date must match ``date_format`` and the flag one of the given
    spellings (compared without case); anything else stops the job, so a bad file is
    never loaded half-typed. ``loaded_at`` is the time of the read.
    """
    text_schema = StructType([StructField(n, StringType()) for n in CSV_HEADER_NAMES])
    raw = spark.read.schema(text_schema).csv(path, header=True, mode="FAILFAST", nullValue="", quote='"', escape='"')
    flag = F.lower(F.col("Discount Applied"))
    typed = [F.col(n).alias(c) for n, c in zip(CSV_HEADER_NAMES[:4], RAW_COLUMNS[:4])]
    typed += [F.col(n).cast("double").alias(c) for n, c in zip(CSV_HEADER_NAMES[4:7], RAW_COLUMNS[4:7])]
    typed += [F.col(n).alias(c) for n, c in zip(CSV_HEADER_NAMES[7:9], RAW_COLUMNS[7:9])]
    typed += [
        F.to_timestamp_ntz(F.col("Transaction Date"), F.lit(date_format)).alias("transaction_date"),
        F.when(flag.isin(*true_values), True)
        .when(flag.isin(*false_values), False)
        .when(flag.isNull(), None)
        .otherwise(F.raise_error(F.concat(F.lit("bad discount flag: "), flag)).cast("boolean"))
        .alias("discount_applied"),
        F.localtimestamp().cast("timestamp_ntz").alias("loaded_at"),
    ]
    return raw.select(*typed)
