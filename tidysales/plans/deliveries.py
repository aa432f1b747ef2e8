"""Merge the feed into the transaction table month by month, and tell what each delivery changed.

The table is a log of row versions, so merging a delivery writes the delivery's own rows
and nothing else, however large the table is. What it changed follows from the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidysales.operators.merge import as_feed_candidates
from tidysales.sources import feed
from tidysales.sources.batches import BATCH
from tidysales.sources.schemas import RAW_COLUMNS
from tidysales.sources.sinks import write_partitioned
from tidysales.sources.tables import feed_lines_in, shop_txns_in
from tidysales.streaming.feed_merge import KEY, merged_sales, write_starting_table
from tidysales.workspace import fresh_path


def _month(time: str) -> Column:
    """Year and month as one number, such as 202403."""
    return (F.year(time) * 100 + F.month(time)).cast("bigint")


def merge_delivery(accepted: DataFrame, store: str, month: int) -> None:
    """Merge a month's accepted feed rows into the table at ``store``.

    Readers see the table before or after the delivery. The same month again replaces
    its own rows, so nothing changes when it comes twice.
    """
    merged_sales(store)(as_feed_candidates(accepted, RAW_COLUMNS), month)


def delivery_changes(spark: SparkSession, store: str) -> DataFrame:
    """Per month merged since the table's last compaction: ids inserted, replaced or outdated.

    An id is outdated if the table already had a row of it that arrived later. Of the
    starting table, only ids and arrival times are read, and only ids that were
    delivered again are put in order.
    """
    versions = merged_sales(store).versions(spark).select(KEY, "loaded_at", BATCH)
    delivered = versions.where(F.col(BATCH) > 0)
    touched = versions.join(delivered.select(KEY).distinct(), KEY, "left_semi")
    earlier = Window.partitionBy(KEY).orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1)
    compared = touched.withColumn("before", F.max("loaded_at").over(earlier)).where(F.col(BATCH) > 0)
    return compared.groupBy(F.col(BATCH).alias("month")).agg(
        F.count_if(F.col("before").isNull()).alias("inserted"),
        F.count_if(F.col("loaded_at") >= F.col("before")).alias("replaced"),
        F.count_if(F.col("loaded_at") < F.col("before")).alias("outdated"),
    )


def run_merge_monthly_deliveries(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the feed of ``folder`` into the table at ``target``, one month of arrival after the other.

    A new table starts from ``shop_txns``. All lines are parsed once and stored by month
    under ``target``/feed, rejected ones beside the accepted. A run that stopped halfway
    may simply be repeated. Read the table with ``feed_merge.read_merged``.
    """
    target = target or fresh_path(spark, "monthly_deliveries")
    lines = feed.classify_lines(feed_lines_in(spark, folder)).where(F.col("status") != "skipped")
    write_partitioned(lines.withColumn("delivery", _month("received_at")), f"{target}/feed", ["delivery", "status"], only_written_partitions=True)
    store = f"{target}/table"
    if merged_sales(store).versions(spark).isEmpty():
        write_starting_table(shop_txns_in(spark, folder), store)
    accepted = spark.read.parquet(f"{target}/feed").where(F.col("status") == "accepted")
    counts = accepted.groupBy(F.col("delivery").cast("bigint").alias("month")).agg(F.count("*").alias("accepted_rows")).checkpoint()
    for month in sorted(row.month for row in counts.select("month").collect()):
        merge_delivery(accepted.where(F.col("delivery") == month), store, month)
    return counts.join(delivery_changes(spark, store), "month").select(
        F.expr("cast(month div 100 as int)").alias("year"),
        F.expr("cast(month % 100 as int)").alias("month_num"),
        "accepted_rows",
        "inserted",
        "replaced",
        "outdated",
    )
