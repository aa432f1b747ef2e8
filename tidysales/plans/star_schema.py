"""The clean sales as a star schema: one fact table that refers to five dimension tables.

A dimension gives each value, NULL included, a key. Once given, a key stays: a later run
adds keys for new values only. All tables keep versions, so readers never see half a run
of one table; dimensions are stored before the facts that refer to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.plans.cleaning import clean_from
from tidysales.sources.sinks import read_table, write_and_reload, write_table
from tidysales.workspace import fresh_path

#: What identifies a row of each dimension, and what else it tells.
DIMENSIONS = {
    "customer": (["customer_id"], []),
    "product": (["category", "item"], []),
    "payment": (["payment_method"], []),
    "location": (["location"], []),
    "day": (["transaction_date"], ["week_day", "month"]),
}


def _same(a: DataFrame, b: DataFrame, columns: list[str]):
    """Equal values, NULL being one of them."""
    return reduce(lambda x, y: x & y, (a[c].eqNullSafe(b[c]) for c in columns))


def update_dimension(clean: DataFrame, name: str, path: str) -> DataFrame:
    """The dimension table at ``path`` with all values of ``clean``; keys that it has stay."""
    columns, more = DIMENSIONS[name]
    key, spark = f"{name}_key", clean.sparkSession
    values = clean.select(*columns, *more).distinct()
    known = read_table(spark, path)
    first = 1
    if known is not None:
        values = values.join(known, _same(values, known, columns), "left_anti")
        first = (known.agg(F.max(key)).first()[0] or 0) + 1
    added = values.select((F.monotonically_increasing_id() + first).alias(key), *columns, *more)
    write_table(added if known is None else known.unionByName(added), path)
    return read_table(spark, path)


def publish_star_schema(clean: DataFrame, target: str) -> DataFrame:
    """Bring the dimensions below ``target`` up to date, replace the fact table, and return it joined to them."""
    dimensions = {name: update_dimension(clean, name, f"{target}/{name}") for name in DIMENSIONS}
    facts = clean
    for name, (columns, _) in DIMENSIONS.items():
        keys = dimensions[name].select(f"{name}_key", *(F.col(c).alias(f"_{c}") for c in columns))
        same = reduce(lambda x, y: x & y, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns))
        facts = facts.join(keys, same, "left").drop(*(f"_{c}" for c in columns))
    measures = [F.col("quantity_combined").alias("quantity"), F.col("imputed_total_spent").alias("revenue")]
    facts = facts.select("transaction_id", *(f"{name}_key" for name in DIMENSIONS), "discount_applied", *measures)
    joined = write_and_reload(clean.sparkSession, facts, f"{target}/sales")
    for name in DIMENSIONS:
        joined = joined.join(dimensions[name], f"{name}_key")
    told = [c for name, (columns, more) in DIMENSIONS.items() for c in (f"{name}_key", *columns, *more)]
    return joined.select("transaction_id", *told, "discount_applied", "quantity", "revenue")


def run_publish_star_schema(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean the sales in ``folder`` once and publish them as a star schema."""
    target = target or fresh_path(spark, "star_schema")
    return publish_star_schema(write_and_reload(spark, clean_from(spark, folder), f"{target}/clean"), target)
