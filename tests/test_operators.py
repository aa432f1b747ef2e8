"""Generic operators on small made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from tidysales.operators.lookup import materialize_lookup, measure
from tidysales.operators.ranking import top_k_overall, top_k_within
from tidysales.operators.repair import conditional_means, fill_from_donor


def test_top_k_within_orders_nulls(spark):
    df = spark.createDataFrame(
        [("g", "b", 5), ("g", None, 5), ("g", "a", None), ("g", "c", 7), (None, "x", 1)],
        "grp string, item string, metric int",
    )
    got = [(r["grp"], r["item"], r["rank"]) for r in top_k_within(df, ["grp"], "metric", "item", 3).collect()]
    assert got == [(None, "x", 1), ("g", "c", 1), ("g", None, 2), ("g", "b", 3)]


def test_top_k_overall_numbers_k_rows(spark):
    df = spark.createDataFrame([(f"i{i}", i % 4) for i in range(20)], "item string, metric int")
    got = top_k_overall(df, "metric", "item", 3).collect()
    assert [r["rank"] for r in got] == [1, 2, 3]
    assert [r["item"] for r in got] == ["i11", "i15", "i19"]


def test_lookup_size_check(spark):
    df = spark.range(10).withColumn("name", F.col("id").cast("string"))
    assert materialize_lookup(df, 10).small
    assert not materialize_lookup(df, 9).small
    assert measure(df)[0] == 10


def test_long_texts_count_towards_a_lookups_size(spark):
    texts = spark.createDataFrame([("é" * 100_000,), (None,)], "name string")
    rows, size = measure(texts.select("name", F.struct("name").alias("nested")))
    assert rows == 2 and 400_000 < size < 401_000
    assert measure(texts.limit(0)) == (0, 0)


def test_donor_fill_same_with_and_without_broadcast(spark):
    df = spark.createDataFrame(
        [("k1", "b"), ("k1", "a"), ("k1", None), ("k2", None), ("k3", "z")], "key string, item string"
    )
    small = sorted(map(tuple, fill_from_donor(df, "key", "item").collect()), key=str)
    shuffled = sorted(map(tuple, fill_from_donor(df, "key", "item", max_broadcast_rows=0).collect()), key=str)
    assert small == shuffled == sorted([("k1", "b"), ("k1", "a"), ("k1", "a"), ("k2", None), ("k3", "z")], key=str)


def test_conditional_means(spark):
    df = spark.createDataFrame(
        [("g", "Cash", 2.0), ("g", "Cash", None), ("g", "Card", 4.0), ("h", "Card", None)],
        "grp string, pay string, q double",
    )
    got = {r["grp"]: r for r in conditional_means(df, ["grp"], "q", "pay", {"Cash": "cash"}, "all").collect()}
    assert (got["g"]["all"], got["g"]["cash"]) == (3.0, 2.0)
    assert (got["h"]["all"], got["h"]["cash"]) == (None, None)
