"""Every version of each transaction, with the time span in which it was the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidysales.operators.merge import as_feed_candidates, as_table_candidates, merge_order
from tidysales.plans.merging import KEY, UPSERT_FEED_SQL, VERSION
from tidysales.sources import feed
from tidysales.sources.schemas import RAW_COLUMNS
from tidysales.sources.sinks import write_and_reload
from tidysales.sources.tables import feed_lines_in, shop_txns_in
from tidysales.workspace import fresh_path

VALUES = [c for c in RAW_COLUMNS if c not in (KEY, VERSION)]


def sales_version_history(table: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """One row per version of a transaction, current from ``valid_from`` until ``valid_to`` (NULL: still current).

    Of several rows that arrived at one time the merge's preference picks the version. A
    version that repeats the one before it is left out. All steps share one shuffle and
    one sort by id and time.
    """
    candidates = as_table_candidates(table, RAW_COLUMNS).unionByName(as_feed_candidates(feed_rows, RAW_COLUMNS))
    _, *preference = merge_order(RAW_COLUMNS, KEY, VERSION)
    by_id = Window.partitionBy(KEY)
    in_time = by_id.orderBy(VERSION)
    arrival, content = F.struct(VERSION), F.struct(*VALUES)
    versions = candidates.withColumn(
        "_new", ~F.lag(arrival).over(by_id.orderBy(VERSION, *preference)).eqNullSafe(arrival)
    ).where("_new")
    changes = versions.withColumn("_changed", ~F.lag(content).over(in_time).eqNullSafe(content)).where("_changed")
    return changes.select(
        KEY, *VALUES, F.col(VERSION).alias("valid_from"), F.lead(VERSION).over(in_time).alias("valid_to")
    )


def as_of(history: DataFrame, moment: str) -> DataFrame:
    """The transactions as they stood at ``moment``, such as ``2024-03-31 23:59:59``."""
    at = F.lit(moment).cast("timestamp_ntz")
    current = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(current).select(KEY, *VALUES, F.col("valid_from").alias(VERSION)).select(*RAW_COLUMNS)


def run_sales_version_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the history of ``shop_txns`` and the accepted feed lines; rejected ones stay in the quarantine."""
    base = target or fresh_path(spark, "sales_history")
    feed.write_ingested(feed.classify_lines(feed_lines_in(spark, folder)), f"{base}/feed")
    history = sales_version_history(shop_txns_in(spark, folder), feed.read_accepted(spark, f"{base}/feed"))
    return write_and_reload(spark, history, f"{base}/history")


# --- reference SQL (DuckDB), over views shop_txns and feed_rows -------------------

_CONTENT = ", ".join(f"{c} := {c}" for c in VALUES)

SALES_VERSION_HISTORY_SQL = f"""
WITH versions AS ({UPSERT_FEED_SQL.replace("PARTITION BY transaction_id", "PARTITION BY transaction_id, loaded_at")}
), told AS (
  SELECT *, struct_pack({_CONTENT}) AS content FROM versions
), compared AS (
  SELECT *, LAG(content) OVER w IS NOT DISTINCT FROM content AND ROW_NUMBER() OVER w > 1 AS repeated
  FROM told WINDOW w AS (PARTITION BY transaction_id ORDER BY loaded_at)
)
SELECT transaction_id, {", ".join(VALUES)}, loaded_at AS valid_from,
       LEAD(loaded_at) OVER (PARTITION BY transaction_id ORDER BY loaded_at) AS valid_to
FROM compared WHERE NOT repeated
"""
