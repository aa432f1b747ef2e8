"""Repeat the price, item, quantity and total repairs until nothing changes.

The one-pass cleaning job repairs each column once, in order, so a quantity it
imputes cannot in turn give a row its missing price (total / quantity), nor that
price a donor item. Here the repairs repeat until a round fills nothing:

* price    ← total / quantity
* item     ← least item of rows with the same category-price key
* quantity ← tiered means (own payment method, customer-category-item, customer)
* total    ← price × quantity

Only missing values are ever filled, never observed or earlier-filled ones, so the
number of filled cells grows every round but the last and the loop must stop.

Rows with none of the four values missing never change. Their contributions to
donors and means are aggregated once; each round then touches only the incomplete
rows, which are checkpointed between rounds to keep the plan short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.functions.keys import category_price_key
from tidysales.functions.numeric import round_half_away, safe_ratio
from tidysales.operators.lookup import DEFAULT_BROADCAST_ROWS, materialize_lookup
from tidysales.plans.cleaning import PAYMENT_METHODS, QUANTITY_GROUP
from tidysales.sources.schemas import RAW_COLUMNS
from tidysales.sources.tables import shop_txns_in

REPAIRED = ("price_per_unit", "item", "quantity", "total_spent")
KEY = "category_price_per_unit"


def _incomplete() -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REPAIRED])


def _quantity_sums(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sums and counts of known quantities per group (with per-method parts) and per customer."""
    q = F.col("quantity")
    known = df.where(q.isNotNull())
    group_known = known.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in QUANTITY_GROUP]))
    method_parts = []
    for i, m in enumerate(PAYMENT_METHODS):
        hit = F.col("payment_method") == F.lit(m)
        method_parts += [F.sum(F.when(hit, q)).alias(f"_s{i}"), F.count(F.when(hit, q)).alias(f"_c{i}")]
    groups = group_known.groupBy(*QUANTITY_GROUP).agg(
        F.sum(q).alias("_s"), F.count(q).alias("_c"), *method_parts
    )
    customers = known.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum(q).alias("_s"), F.count(q).alias("_c")
    )
    return groups, customers


def _merge_sums(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    sums = [c for c in a.columns if c not in keys]
    return a.unionByName(b).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def _donors(df: DataFrame) -> DataFrame:
    pairs = df.where(F.col("item").isNotNull()).select(KEY, "item").distinct()
    return pairs.groupBy(KEY).agg(F.min("item").alias("_donor"))


def _repair_round(
    rows: DataFrame,
    base_donors: DataFrame,
    base_groups: DataFrame,
    base_customers: DataFrame,
    max_broadcast_rows: int,
) -> DataFrame:
    """One round of the four repairs over the incomplete rows."""
    priced = rows.withColumn(
        "price_per_unit",
        F.coalesce(F.col("price_per_unit"), safe_ratio(F.col("total_spent"), F.col("quantity"))),
    ).withColumn(KEY, category_price_key(F.col("category"), F.col("price_per_unit")))

    donors = materialize_lookup(
        base_donors.unionByName(_donors(priced)).groupBy(KEY).agg(F.min("_donor").alias("_donor")),
        max_broadcast_rows,
    )
    itemed = priced.join(donors.side(), on=KEY, how="left").withColumn(
        "item", F.coalesce(F.col("item"), F.col("_donor"))
    ).drop("_donor")

    groups_now, customers_now = _quantity_sums(itemed)
    groups = materialize_lookup(_merge_sums(base_groups, groups_now, list(QUANTITY_GROUP)), max_broadcast_rows)
    customers = materialize_lookup(
        _merge_sums(base_customers, customers_now, ["customer_id"])
        .withColumnRenamed("_s", "_cs")
        .withColumnRenamed("_c", "_cc"),
        max_broadcast_rows,
    )

    own: Column = F.lit(None).cast("double")
    for i, m in reversed(list(enumerate(PAYMENT_METHODS))):
        own = F.when(F.col("payment_method") == F.lit(m), safe_ratio(F.col(f"_s{i}"), F.col(f"_c{i}"))).otherwise(own)
    group_mean = safe_ratio(F.col("_s"), F.col("_c"))
    cust_mean = safe_ratio(F.col("_cs"), F.col("_cc"))
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in QUANTITY_GROUP])
    estimate = F.when(keyed, round_half_away(F.coalesce(own, group_mean, cust_mean), 0))
    quantified = (
        itemed.join(groups.side(), on=list(QUANTITY_GROUP), how="left")
        .join(customers.side(), on="customer_id", how="left")
        .withColumn("quantity", F.coalesce(F.col("quantity"), estimate))
    )
    totalled = quantified.withColumn(
        "total_spent", F.coalesce(F.col("total_spent"), F.col("price_per_unit") * F.col("quantity"))
    )
    return totalled.select(*RAW_COLUMNS, KEY)


def _missing_cells(df: DataFrame) -> int:
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in REPAIRED]).first()
    return sum(row[c] for c in REPAIRED)


def iterative_repair(raw: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Repeat the repairs until a round fills nothing; same rows and 12 raw columns
    plus the category-price key, with no observed value changed."""
    rows = raw.select(*RAW_COLUMNS)
    complete = rows.where(~_incomplete()).withColumn(
        KEY, category_price_key(F.col("category"), F.col("price_per_unit"))
    )
    base_donors = materialize_lookup(_donors(complete), max_broadcast_rows).df
    base_groups_df, base_customers_df = _quantity_sums(complete)
    base_groups = materialize_lookup(base_groups_df, max_broadcast_rows).df
    base_customers = materialize_lookup(base_customers_df, max_broadcast_rows).df

    current = rows.where(_incomplete()).withColumn(KEY, F.lit(None).cast("string")).checkpoint(eager=True)
    missing = _missing_cells(current)
    while True:
        nxt = _repair_round(current, base_donors, base_groups, base_customers, max_broadcast_rows)
        nxt = nxt.checkpoint(eager=True)
        still_missing = _missing_cells(nxt)
        current = nxt
        if still_missing == missing:
            break
        missing = still_missing
    return complete.unionByName(current)


def run_iterative_price_quantity_repair(spark: SparkSession, folder: str) -> DataFrame:
    return iterative_repair(shop_txns_in(spark, folder))
