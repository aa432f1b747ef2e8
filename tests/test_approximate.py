"""Approximate queries against exact answers, within their stated error bounds."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tidysales.operators import profiling
from tidysales.plans import approximate, cleaning
from tidysales.sources.tables import shop_txns_in


def _within(estimate, exact):
    return abs(estimate - exact) <= 2 if exact < 20 else abs(estimate - exact) <= 0.1 * exact


def test_distinct_counts_within_ten_percent(spark, dataset):
    raw = shop_txns_in(spark, dataset)
    est = approximate.run_approx_distinct_counts(spark, dataset).first().asDict()
    exact = profiling.distinct_counts(raw).first().asDict()
    for c, v in exact.items():
        assert _within(est[c], v), (c, est[c], v)


def test_customers_per_month_within_ten_percent(spark, dataset):
    raw = shop_txns_in(spark, dataset)
    est = {(r["year"], r["month_num"]): r["est_customers"] for r in approximate.approx_customers_per_month(raw).collect()}
    d = F.col("transaction_date")
    exact = raw.groupBy(F.year(d).alias("y"), F.month(d).alias("m")).agg(F.count_distinct("customer_id").alias("n"))
    rows = exact.collect()
    assert len(rows) == len(est)
    for r in rows:
        assert _within(est[(r["y"], r["m"])], r["n"])


def test_spend_quantiles_rank_error(spark, dataset):
    clean = cleaning.clean_sales(shop_txns_in(spark, dataset))
    values = {}
    for r in clean.select("category", "imputed_total_spent").collect():
        if r[1] is not None:
            values.setdefault(r[0], []).append(r[1])
    got = approximate.approx_spend_quantiles(clean).collect()
    assert len(got) == len(values)
    for r in got:
        vs = values[r["category"]]
        n = len(vs)
        assert r["values_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            below = sum(1 for v in vs if v < r[col])
            at_or_below = sum(1 for v in vs if v <= r[col])
            assert below < (q + 0.01) * n and at_or_below >= (q - 0.01) * n
            assert r[col] in vs


def test_top_items_by_count_bounds(spark, dataset):
    clean = cleaning.clean_sales(shop_txns_in(spark, dataset))
    items = [r[0] for r in clean.select("item").collect()]
    n = len(items)
    exact = Counter(i for i in items if i is not None)
    got = {r["item"]: r["est_count"] for r in approximate.approx_top_items_by_count(clean).collect()}
    for item, count in exact.items():
        if count >= 0.01 * n:
            assert item in got
        if count < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.001 * n
