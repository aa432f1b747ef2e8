"""Distinct customers of any period, from small summaries that are stored per day.

A summary is a HyperLogLog sketch of the day's customers. Sketches can be merged, and
adding a customer twice changes nothing. So sales that arrive late, or again, only append
a sketch for their own days, and a period is answered without reading any transaction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.functions.calendar import sale_date
from tidysales.sources.tables import shop_txns_in
from tidysales.workspace import fresh_path

#: Sketches of 2^12 buckets, 2 KB at most: estimates have a standard error of 1.6 %.
BUCKETS_LOG2 = 12
DAYS = "sale_date date, customers binary"


def add_sales(sales: DataFrame, store: str) -> None:
    """Add the customers of ``sales`` to the summaries of their days; null customers count for nobody."""
    days = sales.groupBy(sale_date(F.col("transaction_date")).alias("sale_date"))
    days.agg(F.hll_sketch_agg("customer_id", BUCKETS_LOG2).alias("customers")).write.mode("append").parquet(store)


def read_days(spark: SparkSession, store: str) -> DataFrame:
    """The stored summaries; a day has one for each time that sales were added to it."""
    return spark.read.schema(DAYS).parquet(store)


def _estimate(sketches: str):
    return F.hll_sketch_estimate(F.hll_union_agg(sketches)).alias("est_customers")


def customers_between(days: DataFrame, first: dt.date, last: dt.date) -> int:
    """Estimated number of customers who bought from ``first`` to ``last``, both included."""
    return days.filter(F.col("sale_date").between(first, last)).agg(_estimate("customers")).first()[0] or 0


def customers_per_range_of_months(days: DataFrame) -> DataFrame:
    """``est_customers`` for every range of whole months between the first and the last sale.

    The days of a month are merged once. All further work follows the length of the calendar only.
    """
    month = F.trunc("sale_date", "month").cast("date")
    months = days.groupBy(month.alias("month")).agg(F.hll_union_agg("customers").alias("customers"))
    each = lambda first, last: F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    span = days.agg(F.min(month).alias("first"), F.max(month).alias("last")).dropna()
    starts = span.select(each(F.col("first"), F.col("last")).alias("from_month"), "last")
    ranges = starts.select("from_month", each(F.col("from_month"), F.col("last")).alias("to_month"))
    covered = ranges.select("*", each(F.col("from_month"), F.col("to_month")).alias("month"))
    return covered.join(months, "month").groupBy("from_month", "to_month").agg(_estimate("customers")).join(ranges, ["from_month", "to_month"], "right").select(
        "from_month", "to_month", F.coalesce("est_customers", F.lit(0)).cast("bigint").alias("est_customers")
    )


def run_customers_over_any_period(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Add the sales in ``folder`` to the daily summaries in ``store`` and answer all ranges of months from them."""
    store = store or fresh_path(spark, "customers_per_day")
    add_sales(shop_txns_in(spark, folder), store)
    return customers_per_range_of_months(read_days(spark, store))


# Exact counts (DuckDB), which the estimates must come close to.
CUSTOMERS_OVER_ANY_PERIOD_SQL = """
WITH months AS (
  SELECT CAST(UNNEST(generate_series(date_trunc('month', MIN(transaction_date)), date_trunc('month', MAX(transaction_date)), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM shop_txns),
bought AS (SELECT DISTINCT CAST(date_trunc('month', transaction_date) AS DATE) AS m, customer_id FROM shop_txns)
SELECT a.m AS from_month, b.m AS to_month, COUNT(DISTINCT customer_id) AS customers
FROM months a JOIN months b ON a.m <= b.m LEFT JOIN bought ON bought.m BETWEEN a.m AND b.m
GROUP BY 1, 2
"""
