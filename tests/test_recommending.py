"""Recommendations: more hits than the best sellers get, and right shapes on small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from tests.conftest import table_dir
from tidysales.operators.numbering import number_values
from tidysales.plans import cleaning, recommending


def test_more_hits_than_best_sellers(spark):
    clean = cleaning.run_clean_sales(spark, table_dir("sf0.01"))
    sales = [r for r in clean.select("customer_id", "item", "transaction_date").distinct().collect() if r.customer_id and r.item]
    split = max(r.transaction_date for r in sales) - dt.timedelta(days=90)
    later = {(r.customer_id, r.item) for r in sales if r.transaction_date > split}
    earlier = {(r.customer_id, r.item) for r in sales if r.transaction_date <= split}
    rows = defaultdict(list)
    for r in recommending.recommend_items(clean).collect():
        rows[r.basis, r.customer_id].append((r["rank"], r.item))
    assert all(sorted(n for n, _ in made) == list(range(1, 11)) and len({i for _, i in made}) == 10 for made in rows.values())
    tested = {c for basis, c in rows if basis == "backtest"}
    assert tested == {c for c, _ in earlier} and {c for basis, c in rows if basis == "current"} == {r.customer_id for r in sales}
    best = [item for item, _ in Counter(item for _, item in earlier).most_common(10)]
    hits = sum((c, item) in later for c in tested for _, item in rows["backtest", c])
    assert hits >= 1.5 * sum((c, item) in later for c in tested for item in best)


def test_small_and_empty_tables(spark):
    # Sales made up for the test: all of them recent, so nothing is left to learn a backtest from.
    day = dt.date(2024, 5, 1)
    rows = [("a", "tea", day), ("a", "tea", day), ("b", "jam", day), ("b", None, day), (None, "jam", day)]
    sales = spark.createDataFrame(rows, "customer_id string, item string, transaction_date date")
    made = recommending.recommend_items(sales).collect()
    assert {(r.basis, r.customer_id, r.item) for r in made} == {("current", c, i) for c in "ab" for i in ("tea", "jam")}
    assert {r.item for r in made if r.customer_id == "a" and r["rank"] == 1} == {"tea"}
    assert recommending.recommend_items(sales.limit(0)).count() == 0


def test_learning_sends_factors_to_few_item_blocks(spark, monkeypatch):
    # Purchases made up for the test. Every step sends a customer's factors once per block of items.
    purchases = spark.range(400).selectExpr("'c' || id % 20 as customer_id", "'i' || id div 20 as item", "id % 3 + 1 as times")
    models = []

    class Watched(recommending.ALS):
        def fit(self, ratings):
            models.append(super().fit(ratings))
            return models[-1]

    monkeypatch.setattr(recommending, "ALS", Watched)
    assert recommending.likely_items(purchases).count() == 200
    assert models[0].itemFactors.rdd.getNumPartitions() <= 3


def test_numbers_have_no_gaps(spark):
    values = spark.range(1000).selectExpr("cast(id % 300 as string) as name").repartition(7)
    numbered = number_values(values, "name", "number").collect()
    assert sorted(r.number for r in numbered) == list(range(300)) and len({r.name for r in numbered}) == 300
