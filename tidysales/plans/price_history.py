"""The price in force at each sale, taken from earlier sales of the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidysales.functions.numeric import safe_ratio
from tidysales.sources.tables import shop_txns_in

PRODUCT = ["category", "item"]
AT = "transaction_date"


def prices_in_force(raw: DataFrame) -> DataFrame:
    """Per product and moment of sale: ``in_force``, the ``since`` and ``price`` of the last earlier moment with a price.

    A moment's price is the one that most of its rows carry, the least of several. Each
    day looks back over its own moments, and over one row per earlier day, so a product
    that makes up much of the table is spread over its days.
    """
    rows = raw.dropna(subset=PRODUCT).groupBy(*PRODUCT, AT, "price_per_unit").agg(F.count("*").alias("rows"))
    usual = F.min(F.when(F.col("price_per_unit").isNotNull(), F.struct(-F.col("rows"), "price_per_unit")))["price_per_unit"]
    moments = rows.groupBy(*PRODUCT, AT).agg(usual.alias("price")).withColumns(
        {"day": F.to_date(AT), "priced": F.when(F.col("price").isNotNull(), F.struct(F.col(AT).alias("since"), "price"))}
    )
    earlier = lambda column, window: F.last(column, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))
    days = moments.groupBy(*PRODUCT, "day").agg(F.max("priced").alias("priced"))
    days = days.select(*PRODUCT, "day", earlier("priced", Window.partitionBy(*PRODUCT).orderBy("day")).alias("before"))
    same_day = earlier("priced", Window.partitionBy(*PRODUCT, "day").orderBy(AT))
    found = moments.withColumn("same_day", same_day).join(days, [*PRODUCT, "day"])
    return found.select(*PRODUCT, AT, F.coalesce("same_day", "before").alias("in_force")).dropna(subset=["in_force"])


def price_in_force_at_sale(raw: DataFrame) -> DataFrame:
    """Every sale with the price in force, and its price and quantity completed from it where only the total is known."""
    price = F.coalesce("price_per_unit", safe_ratio(F.col("total_spent"), F.col("quantity")), "in_force.price")
    filled = raw.join(prices_in_force(raw), [*PRODUCT, AT], "left").withColumn("filled_price", price)
    return filled.select(
        "transaction_id",
        *PRODUCT,
        AT,
        F.col("in_force.price").alias("price_in_force"),
        F.col("in_force.since").alias("in_force_since"),
        "filled_price",
        F.coalesce("quantity", safe_ratio(F.col("total_spent"), F.col("filled_price"))).alias("filled_quantity"),
    )


def run_price_in_force_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    return price_in_force_at_sale(shop_txns_in(spark, folder))


# Reference SQL (DuckDB).
PRICE_IN_FORCE_AT_SALE_SQL = """
WITH counted AS (
  SELECT category, item, transaction_date AS since, price_per_unit AS price, COUNT(*) AS n
  FROM shop_txns WHERE price_per_unit IS NOT NULL GROUP BY ALL),
priced AS (
  SELECT category, item, since, price FROM counted
  QUALIFY ROW_NUMBER() OVER (PARTITION BY category, item, since ORDER BY n DESC, price) = 1),
joined AS (
  SELECT s.*, p.price, p.since, COALESCE(s.price_per_unit, s.total_spent / NULLIF(s.quantity, 0), p.price) AS filled_price
  FROM shop_txns s ASOF LEFT JOIN priced p
    ON s.category = p.category AND s.item = p.item AND s.transaction_date > p.since)
SELECT transaction_id, category, item, transaction_date, price AS price_in_force, since AS in_force_since, filled_price,
       COALESCE(quantity, total_spent / NULLIF(filled_price, 0)) AS filled_quantity
FROM joined
"""
