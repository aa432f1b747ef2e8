"""Publishing the clean table and running the report suite over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.plans import audits, reports
from tidysales.plans.cleaning import clean_from, clean_sales
from tidysales.plans.merging import run_upsert_feed_into_sales
from tidysales.sources.schemas import CLEAN_SALES
from tidysales.sources.sinks import write_and_reload, write_partitioned
from tidysales.workspace import fresh_path

PARTITIONS = ["year", "month_num"]


def with_partition_columns(clean: DataFrame) -> DataFrame:
    """Add ``year`` and ``month_num`` (1 to 12) of the sale date."""
    d = F.col("transaction_date")
    return clean.withColumn("year", F.year(d)).withColumn("month_num", F.month(d))


def publish_clean_partitioned(
    spark: SparkSession, clean: DataFrame, target: str, only_written_partitions: bool = False
) -> DataFrame:
    """Write the clean table partitioned by sale year and month; report rows per partition.

    Month and year reports that filter on the partition columns then read only
    their folders. A rerun replaces the whole table, or with
    ``only_written_partitions`` just the partitions this run holds (for republishing
    some months); either way no row is stored twice.
    """
    write_partitioned(with_partition_columns(clean), target, PARTITIONS, only_written_partitions)
    stored = spark.read.parquet(target)
    return (
        stored.groupBy(*PARTITIONS)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("year").cast("int"), F.col("month_num").cast("int"), "rows")
        .orderBy(*PARTITIONS)
    )


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The published clean table: clean columns plus the partition columns."""
    return spark.read.parquet(target).select(
        *[F.col(f.name).cast(f.dataType) for f in CLEAN_SALES.fields], "year", "month_num"
    )


def store_clean(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Clean once, store at ``target``, and return the stored table for several reports to share."""
    return write_and_reload(spark, clean_from(spark, folder), target)


def sales_report_suite(clean: DataFrame) -> dict[str, DataFrame]:
    """All sixteen reports over one (stored) clean table.

    Reports that group by the same columns share one pass over the table: its totals are
    stored, and the reports sum them up further.
    """
    sources = {}
    for by, names in reports.SHARED_PASSES.items():
        sources |= dict.fromkeys(names, reports.sales_totals(clean, *by).checkpoint())
    return {name: report(sources.get(name, clean)) for name, report in reports.SUITE.items()}


def write_report_suite(results: dict[str, DataFrame], target: str) -> DataFrame:
    """Write every report to a table of its own below ``target``; one row per report with its path and rows."""
    written = []
    for name, report in results.items():
        path = f"{target}/{name}"
        report.write.mode("overwrite").parquet(path)
        written.append((name, path, report.sparkSession.read.parquet(path).count()))
    spark = next(iter(results.values())).sparkSession
    return spark.createDataFrame(written, "report string, path string, rows bigint")


# --- jobs over a folder of tables -------------------------------------------------


def run_publish_clean_partitioned(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or fresh_path(spark, "clean_sales_by_month")
    return publish_clean_partitioned(spark, clean_from(spark, folder), target)


def run_sales_report_suite(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean once, store, then write all sixteen reports over the stored table."""
    target = target or fresh_path(spark, "report_suite")
    return write_report_suite(sales_report_suite(store_clean(spark, folder, f"{target}/clean")), f"{target}/reports")


def run_refresh_sales_mart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the delivered feed, clean the merged table and write all sixteen reports; returns the clean table.

    Below ``target`` lie ``merged`` (with the feed's quarantine), ``clean`` and
    ``reports``. A rerun replaces the clean table and the reports.
    """
    target = target or fresh_path(spark, "sales_mart")
    merged = run_upsert_feed_into_sales(spark, folder, f"{target}/merged")
    clean = write_and_reload(spark, clean_sales(merged), f"{target}/clean")
    write_report_suite(sales_report_suite(clean), f"{target}/reports")
    return clean


def run_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audits.revenue_reconciliation(store_clean(spark, folder, fresh_path(spark, "reconciliation_clean")))
