"""Items that each customer is likely to buy next, learned from what similar customers buy."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.operators.numbering import number_values
from tidysales.plans.cleaning import clean_from

TOP_ITEMS = 10
HELD_OUT_DAYS = 90
_FACTORS = 32
_PURCHASES_PER_BLOCK = 5_000_000
# Most customers buy from every block of items, so each step sends their factors once per block.
_ITEM_BLOCKS = 3
_SCHEMA = "basis string, customer_id string, rank int, item string"


def likely_items(purchases: DataFrame, k: int = TOP_ITEMS) -> DataFrame:
    """For each customer of ``purchases`` (customer_id, item, times), the ``k`` likeliest items by ``rank``.

    Customers and items are described by factors whose products tell how sure a purchase
    is (matrix factorisation on implicit feedback). What a customer bought before may be
    recommended again. Customers with few purchases get what similar ones buy.
    """
    customers = number_values(purchases, "customer_id", "customer").checkpoint()
    items = number_values(purchases, "item", "product").checkpoint()
    known = purchases.join(customers, "customer_id").join(items, "item")
    ratings = known.select("customer", "product", F.col("times").cast("float")).checkpoint()
    blocks = max(10, ratings.count() // _PURCHASES_PER_BLOCK)
    learner = ALS(
        rank=_FACTORS, alpha=1.0, regParam=0.1, implicitPrefs=True, seed=1,
        userCol="customer", itemCol="product", ratingCol="times", numUserBlocks=blocks, numItemBlocks=_ITEM_BLOCKS,
    )
    best = learner.fit(ratings).recommendForAllUsers(k)
    ranked = best.select("customer", F.posexplode("recommendations.product").alias("place", "product"))
    named = ranked.join(items, "product").join(customers, "customer")
    return named.select("customer_id", (F.col("place") + 1).alias("rank"), "item")


def recommend_items(clean: DataFrame, k: int = TOP_ITEMS, held_out_days: int = HELD_OUT_DAYS) -> DataFrame:
    """Recommendations from all sales (``basis`` "current") and from those before the last ``held_out_days`` ("backtest").

    The second set shows how good the method is: compare it with what the customers then
    bought. Rows without a customer or an item are left out. A basis without rows gives none.
    """
    sold = clean.dropna(subset=["customer_id", "item"]).groupBy("customer_id", "item", "transaction_date")
    by_day = sold.agg(F.count("*").alias("times")).checkpoint()
    latest = F.lit(by_day.agg(F.max("transaction_date")).first()[0]).cast("date")
    bases = {"current": by_day, "backtest": by_day.where(F.col("transaction_date") <= F.date_sub(latest, held_out_days))}
    made = [
        likely_items(rows.groupBy("customer_id", "item").agg(F.sum("times").alias("times")), k).select(F.lit(basis).alias("basis"), "*")
        for basis, rows in bases.items()
        if not rows.isEmpty()
    ]
    return reduce(DataFrame.unionByName, made) if made else clean.sparkSession.createDataFrame([], _SCHEMA)


def run_recommend_items(spark: SparkSession, folder: str) -> DataFrame:
    return recommend_items(clean_from(spark, folder))
