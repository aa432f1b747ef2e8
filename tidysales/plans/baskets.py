"""Items that the same customers buy, and how much more often than chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.plans.cleaning import clean_from, over_clean

MIN_SHARE = 0.01
# Cells of the customer-by-item matrix that a task multiplies at a time (64 MB).
CELLS = 1 << 24
_TILE = 1024


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of items, how many of the baskets at hand hold both: the customer-by-item matrix times itself."""
    for batch in batches:
        coded = batch["items"].flatten().dictionary_encode()
        names, codes = coded.dictionary, coded.indices.to_numpy()
        basket = pc.list_parent_indices(batch["items"]).to_numpy()
        height = max(1, CELLS // max(1, len(names)))
        for top in range(0, len(batch["items"]), height):
            begin, end = np.searchsorted(basket, (top, top + height))
            held = np.zeros((min(height, len(batch["items"]) - top), len(names)), np.float32)
            held[basket[begin:end] - top, codes[begin:end]] = 1
            for left in range(0, len(names), _TILE):
                both = np.triu(held[:, left : left + _TILE].T @ held, left + 1)
                a, b = np.nonzero(both)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(a + left)), names.take(pa.array(b)), pa.array(both[a, b].astype(np.int64))],
                    names=["one", "other", "times"],
                )


def items_bought_together(clean: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of items that at least ``min_share`` of all customers buy both of, with their lift.

    Rows are reduced to distinct (customer, item) pairs first, and only items that reach
    the share alone can be part of a pair, so a basket is no longer than the list of such
    items. Pairs are counted within each task and summed over tasks; no customer's pairs
    are listed. ``lift`` is 1 where two items meet as often as chance would have it.
    """
    named = clean.where(F.col("customer_id").isNotNull() & F.col("item").isNotNull())
    bought = named.select("customer_id", "item").distinct().checkpoint()
    everyone = bought.agg(F.count_distinct("customer_id")).first()[0]
    often = lambda customers: F.col(customers) / F.lit(everyone) >= F.lit(min_share)
    popular = bought.groupBy("item").agg(F.count("*").alias("customers")).where(often("customers")).checkpoint()
    baskets = bought.join(popular, "item", "left_semi").groupBy("customer_id").agg(F.collect_list("item").alias("items"))
    counted = baskets.select("items").mapInArrow(_count_pairs, "one string, other string, times bigint")
    pairs = (
        counted.groupBy(F.least("one", "other").alias("item_a"), F.greatest("one", "other").alias("item_b"))
        .agg(F.sum("times").alias("customers_both"))
        .where(often("customers_both"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(popular.toDF(f"item_{side}", f"customers_{side}"), f"item_{side}")
    by_chance = F.col("customers_a").cast("double") * F.col("customers_b")
    lift = F.col("customers_both").cast("double") * F.lit(everyone) / by_chance
    return pairs.select("item_a", "item_b", "customers_a", "customers_b", "customers_both", lift.alias("lift"))


ITEMS_BOUGHT_TOGETHER_SQL = over_clean(f"""
, bought AS (
  SELECT DISTINCT customer_id, item FROM clean WHERE customer_id IS NOT NULL AND item IS NOT NULL
), everyone AS (
  SELECT COUNT(DISTINCT customer_id) AS n FROM bought
), sold AS (
  SELECT item, COUNT(*) AS n FROM bought GROUP BY item
), pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS n
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.item < b.item GROUP BY ALL
)
SELECT item_a, item_b, a.n AS customers_a, b.n AS customers_b, pairs.n AS customers_both,
       CAST(pairs.n AS DOUBLE) * everyone.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sold a ON a.item = item_a JOIN sold b ON b.item = item_b, everyone
WHERE pairs.n / everyone.n >= {MIN_SHARE}
""")


def run_items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return items_bought_together(clean_from(spark, folder))
