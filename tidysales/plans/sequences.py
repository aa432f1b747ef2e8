"""What customers buy next: items that many of them buy one after the other."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.plans.cleaning import clean_from, over_clean

MIN_SHARE = 0.02
_STEPS = ("first_item", "second_item", "third_item")


def buying_sequences(clean: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Sequences of two or three items that at least ``min_share`` of all customers follow.

    A customer follows a sequence if they bought its items in this order on ever later
    dates. ``confidence`` is the share of those who followed it up to its last item.
    Purchases are reduced to the different items of each customer and day first, so a
    customer's history is no longer than the calendar times the catalogue, however much
    they buy. Rows without a customer, an item or a date are left out.
    """
    bought = clean.dropna(subset=["customer_id", "item", "transaction_date"])
    days = bought.groupBy("customer_id", "transaction_date").agg(F.collect_set("item").alias("items"))
    in_order = F.sort_array(F.collect_list(F.struct("transaction_date", "items")))
    histories = days.groupBy("customer_id").agg(in_order.getField("items").alias("sequence")).checkpoint()
    everyone = histories.count()
    # Half a customer less than needed, so that rounding never moves the threshold.
    needed = math.ceil(everyone * min_share - 1e-6)
    miner = PrefixSpan(minSupport=max(0.0, needed - 0.5) / max(1, everyone), maxPatternLength=len(_STEPS))
    found = miner.findFrequentSequentialPatterns(histories.select("sequence"))
    # The miner also reports items that are bought on the same date.
    one_a_day = found.where(F.forall("sequence", lambda items: F.size(items) == 1))
    followed = one_a_day.select(F.flatten("sequence").alias("steps"), F.col("freq").alias("customers")).checkpoint()
    longer = followed.where(F.size("steps") > 1).withColumn("before", F.slice("steps", 1, F.size("steps") - 1))
    before = followed.toDF("before", "customers_before")
    return longer.join(before, "before").select(
        *[F.get("steps", F.lit(i)).alias(name) for i, name in enumerate(_STEPS)],
        "customers",
        (F.col("customers") / F.col("customers_before")).alias("confidence"),
    )


BUYING_SEQUENCES_SQL = over_clean(f"""
, bought AS (
  SELECT DISTINCT customer_id, item, transaction_date AS day FROM clean WHERE customer_id IS NOT NULL AND item IS NOT NULL
), spans AS (
  SELECT customer_id, item, MIN(day) AS earliest, MAX(day) AS latest FROM bought GROUP BY ALL
), needed AS (
  SELECT COUNT(DISTINCT customer_id) * {MIN_SHARE} - 1e-6 AS n FROM bought
), buyers AS (
  SELECT item, COUNT(*) AS n FROM spans GROUP BY item
), pairs AS (
  SELECT a.item AS one, b.item AS two, COUNT(*) AS n
  FROM spans a JOIN spans b ON a.customer_id = b.customer_id AND a.earliest < b.latest
  GROUP BY ALL HAVING COUNT(*) >= (SELECT n FROM needed)
), reached AS (
  SELECT a.customer_id, one, two, MIN(b.day) AS day
  FROM pairs JOIN spans a ON a.item = one
  JOIN bought b ON b.item = two AND b.customer_id = a.customer_id AND b.day > a.earliest
  GROUP BY ALL
), triples AS (
  SELECT one, two, c.item AS three, COUNT(*) AS n
  FROM reached r JOIN spans c ON c.customer_id = r.customer_id AND r.day < c.latest
  GROUP BY ALL HAVING COUNT(*) >= (SELECT n FROM needed)
)
SELECT one AS first_item, two AS second_item, NULL AS third_item, pairs.n AS customers, pairs.n / buyers.n AS confidence
FROM pairs JOIN buyers ON item = one
UNION ALL
SELECT one, two, three, triples.n, triples.n / pairs.n FROM triples JOIN pairs USING (one, two)
""")


def run_buying_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return buying_sequences(clean_from(spark, folder))
