"""Profiles of the raw transaction table, before any repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.operators import profiling
from tidysales.plans.cleaning import clean_from, over_clean
from tidysales.sources.schemas import RAW_COLUMNS
from tidysales.sources.tables import shop_txns_in


def residual_nulls(clean: DataFrame) -> DataFrame:
    """What cleaning could not repair: NULL items, combined quantities and totals."""
    return clean.agg(
        F.count_if(F.col("item").isNull()).alias("item_nulls"),
        F.count_if(F.col("quantity_combined").isNull()).alias("quantity_nulls"),
        F.count_if(F.col("imputed_total_spent").isNull()).alias("total_spent_nulls"),
    )


def run_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.distinct_counts(shop_txns_in(spark, folder), RAW_COLUMNS)


def run_approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_distinct_counts(shop_txns_in(spark, folder), RAW_COLUMNS)


def run_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(shop_txns_in(spark, folder), RAW_COLUMNS)


def run_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.key_uniqueness(shop_txns_in(spark, folder), "transaction_id")


def run_rows_missing_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_rows(shop_txns_in(spark, folder), "quantity")


def run_rows_missing_total(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_rows(shop_txns_in(spark, folder), "total_spent")


def run_profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(shop_txns_in(spark, folder), RAW_COLUMNS)


def run_residual_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return residual_nulls(clean_from(spark, folder))


# --- reference SQL (DuckDB), stating what the profiles return ---------------------

_COLS = RAW_COLUMNS

PROFILE_SQL = {
    "distinct_counts": "SELECT "
    + ", ".join(f"COUNT(DISTINCT {c}) AS {c}" for c in _COLS)
    + " FROM shop_txns",
    "null_counts": "SELECT "
    + ", ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL) AS {c}_nulls" for c in _COLS)
    + " FROM shop_txns",
    "key_uniqueness": "SELECT COUNT(DISTINCT transaction_id) AS unique_fields, COUNT(*) AS row_count"
    " FROM shop_txns",
    "rows_missing_quantity": "SELECT * FROM shop_txns WHERE quantity IS NULL",
    "rows_missing_total": "SELECT * FROM shop_txns WHERE total_spent IS NULL",
    "profile_raw_columns": " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, COUNT(*) AS row_count,"
        f" COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count,"
        f" COUNT(DISTINCT {c}) AS distinct_count FROM shop_txns"
        for c in _COLS
    ),
}

PROFILE_SQL["residual_nulls"] = over_clean(
    "SELECT COUNT(*) FILTER (WHERE item IS NULL) AS item_nulls,"
    " COUNT(*) FILTER (WHERE quantity_combined IS NULL) AS quantity_nulls,"
    " COUNT(*) FILTER (WHERE imputed_total_spent IS NULL) AS total_spent_nulls FROM clean"
)
