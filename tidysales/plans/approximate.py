"""Approximate analytics for tables too large for exact answers.

All use fixed-size, mergeable sketches built map-side, so the shuffle carries one
sketch per task rather than rows: HyperLogLog++ for distinct counts, a quantile
summary for percentiles, and a frequent-items sketch for best sellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.operators.profiling import approx_distinct_counts
from tidysales.plans.cleaning import clean_from, repair_items
from tidysales.plans.reports import REV
from tidysales.sources.schemas import RAW_COLUMNS
from tidysales.sources.tables import shop_txns_in

# Relative standard deviation of the HyperLogLog++ estimates (10% is five deviations).
DISTINCT_RSD = 0.02
# Quantile summary accuracy: rank error at most 1 / accuracy of the values.
QUANTILE_ACCURACY = 1_000
# Items tracked by the frequent-items sketch; count error is a few N / this.
TRACKED_ITEMS = 10_000


def approx_customers_per_month(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per calendar year and month."""
    d = F.col("transaction_date")
    return (
        raw.groupBy(F.year(d).alias("year"), F.month(d).alias("month_num"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("est_customers"))
        .orderBy("year", "month_num")
    )


def approx_spend_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: revenue values counted, and approximate 50th, 90th, 99th percentiles."""
    qs = F.percentile_approx(F.col(REV), [0.5, 0.9, 0.99], accuracy)
    per_cat = clean.where(F.col(REV).isNotNull()).groupBy("category").agg(
        F.count(F.col(REV)).alias("values_count"), qs.alias("_q")
    )
    return per_cat.select(
        "category",
        "values_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_items_by_count(
    clean: DataFrame, min_share: float = 0.01, tracked: int = TRACKED_ITEMS
) -> DataFrame:
    """Items holding at least ``min_share`` of all rows, with estimated row counts.

    One pass builds the row count and a frequent-items sketch. An item is reported
    when its estimate reaches three quarters of the share, a cut that the sketch's
    error cannot push a qualifying item below nor a half-share item above.
    """
    most = int(1 / (min_share * 0.75)) + 1
    sketch = clean.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(item, {most}, {tracked})").alias("_top"),
    )
    items = sketch.select("_n", F.explode("_top").alias("_e")).select(
        "_n", F.col("_e.item").alias("item"), F.col("_e.count").alias("est_count")
    )
    return items.where(
        F.col("item").isNotNull() & (F.col("est_count") >= F.col("_n") * F.lit(min_share * 0.75))
    ).select("item", "est_count").orderBy(F.col("est_count").desc())


# --- jobs over a folder of tables -------------------------------------------------


def run_approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_counts(shop_txns_in(spark, folder), RAW_COLUMNS, DISTINCT_RSD)


def run_approx_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx_customers_per_month(shop_txns_in(spark, folder))


def run_approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_spend_quantiles(clean_from(spark, folder))


def run_approx_top_items_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_items_by_count(repair_items(shop_txns_in(spark, folder)))
