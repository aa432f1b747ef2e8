"""Iterative repair, the learned quantity model, publishing and query plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidysales.plans import cleaning, iterative, learning, publishing, reports
from tidysales.sources.schemas import CLEAN_COLUMNS, RAW_COLUMNS, SHOP_TXNS
from tidysales.sources.tables import shop_txns_in
from tidysales.workspace import fresh_path

D = dt.datetime(2024, 4, 8)


def test_iterative_repair_lets_a_quantity_feed_a_price(spark):
    # Made-up rows: R3 lacks price and quantity; its quantity comes from the mean of
    # (C1, Food, A), 2, and the next round gives it price 10 / 2 = 5. The one-pass
    # cleaning job leaves its price missing.
    rows = [
        ("R1", "C1", "Food", "A", 5.0, 2.0, 10.0, "Cash", "Store", D, None, D),
        ("R2", "C1", "Food", "B", 7.0, 3.0, 21.0, "Cash", "Store", D, None, D),
        ("R3", "C1", "Food", "A", None, None, 10.0, "Cash", "Store", D, None, D),
    ]
    raw = spark.createDataFrame(rows, SHOP_TXNS)
    out = {r["transaction_id"]: r for r in iterative.iterative_repair(raw).collect()}
    assert out["R3"]["quantity"] == 2.0
    assert out["R3"]["price_per_unit"] == 5.0
    assert out["R3"]["category_price_per_unit"] == "Food_5"
    once = {r["transaction_id"]: r for r in cleaning.clean_sales(raw).collect()}
    assert once["R3"]["price_per_unit"] is None


def test_iterative_repair_keeps_rows_and_reaches_a_fixpoint(spark, dataset):
    raw = shop_txns_in(spark, dataset)
    repaired = iterative.iterative_repair(raw)
    assert repaired.count() == raw.count()
    again = iterative.iterative_repair(repaired.select(*RAW_COLUMNS))
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in repaired.collect()])
    missing = repaired.where("item IS NULL OR quantity IS NULL OR price_per_unit IS NULL").count()
    clean_missing = cleaning.clean_sales(raw).where("item IS NULL OR quantity_combined IS NULL").count()
    assert missing <= clean_missing + raw.where("price_per_unit IS NULL").count()


def test_learned_model_is_no_worse_than_category_means(spark, dataset):
    clean = cleaning.clean_sales(shop_txns_in(spark, dataset))
    model = learning.fit_quantity_model(clean)
    errors = learning.held_out_errors(clean, model).first()
    assert errors["held_out_rows"] > 0
    assert errors["model_mae"] <= errors["baseline_mae"]
    preds = model.predict(clean.where("quantity IS NULL")).collect()
    assert len(preds) == clean.where("quantity IS NULL").count()
    assert all(1 <= p["predicted_quantity"] <= 10 for p in preds)


def test_no_task_learns_from_a_whole_large_partition(spark, monkeypatch):
    # Sales made up for the test, all in one partition.
    sale = "cast(id as string) || 'x' as transaction_id, 'Food' as category, 'Cash' as payment_method, 'Store' as location"
    names = "'Yes' as discount_applied, 'Monday' as week_day, 'May' as month, 2.5D as price_per_unit, cast(id % 9 + 1 as double) as quantity"
    clean = spark.range(0, 3000, 1, 1).selectExpr(*f"{sale}, {names}".split(", "))
    learned_from = []
    fit_trees = learning._fit_trees
    monkeypatch.setattr(learning, "ROWS_PER_TASK", 500, raising=False)
    monkeypatch.setattr(learning, "_fit_trees", lambda train, *args: learned_from.append(train) or fit_trees(train, *args))
    learning.fit_quantity_model(clean, max_iter=1)
    for train in learned_from:
        assert max(r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect()) <= 550


def test_publish_round_trip_and_rerun(spark, dataset):
    clean = cleaning.clean_sales(shop_txns_in(spark, dataset))
    target = fresh_path(spark, "test_publish")
    first = publishing.publish_clean_partitioned(spark, clean, target).collect()
    second = publishing.publish_clean_partitioned(spark, clean, target).collect()
    assert first == second
    assert sum(r["rows"] for r in second) == clean.count()
    stored = publishing.read_published(spark, target)
    assert stored.columns == [*CLEAN_COLUMNS, "year", "month_num"]
    assert_same_rows(
        [tuple(r) for r in stored.select(*CLEAN_COLUMNS).collect()], [tuple(r) for r in clean.collect()]
    )


def test_clean_rerun_replaces(spark, dataset):
    target = fresh_path(spark, "test_clean")
    cleaning.run_clean_sales(spark, dataset, target)
    again = cleaning.run_clean_sales(spark, dataset, target)
    assert again.count() == shop_txns_in(spark, dataset).count()


def test_plans_stay_in_the_jvm(spark, dataset):
    clean = cleaning.clean_sales(shop_txns_in(spark, dataset))
    for name, report in reports.SUITE.items():
        plan = report(clean)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)
