"""Hand-worked rows through the cleaning job and the reports.

All rows here are made up for the tests: customers C1 to C4, items A to Z.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tidysales.operators import profiling
from tidysales.plans import cleaning, reports
from tidysales.sources.schemas import SHOP_TXNS

D = dt.datetime(2024, 4, 8)

# id, customer, category, item, price, qty, total, payment, then the expected
# price', key, item', imputed, combined, total' after cleaning.
CASES = [
    ("E01", "C1", "Food", "A", 5.0, 2.0, 10.0, "Cash", 5.0, "Food_5", "A", None, 2, 10.0),
    ("E02", "C1", "Food", "A", 5.0, 3.0, 15.0, "Cash", 5.0, "Food_5", "A", None, 3, 15.0),
    ("E03", "C1", "Food", "A", 5.0, 10.0, 50.0, "Credit Card", 5.0, "Food_5", "A", None, 10, 50.0),
    ("E04", "C1", "Food", "A", 5.0, 9.0, 45.0, "Voucher", 5.0, "Food_5", "A", None, 9, 45.0),
    ("E05", "C1", "Food", "B", 6.5, 1.0, 6.5, "Cash", 6.5, "Food_6.5", "B", None, 1, 6.5),
    ("E06", "C1", "Food", None, None, 1.0, 6.5, "Cash", 6.5, "Food_6.5", "B", None, 1, 6.5),
    ("E07", "C1", "Food", None, 5.0, None, None, "Cash", 5.0, "Food_5", "A", 3, 3, 15.0),
    ("E08", "C1", "Food", None, 5.0, None, None, "Digital Wallet", 5.0, "Food_5", "A", 6, 6, 30.0),
    ("E09", "C1", "Food", "A", 5.0, None, None, "Voucher", 5.0, "Food_5", "A", 6, 6, 30.0),
    ("E10", "C1", "Butchers", "C", 20.0, None, None, "Cash", 20.0, "Butchers_20", "C", 4, 4, 80.0),
    ("E11", "C1", "Food", None, 8.0, None, None, "Cash", 8.0, "Food_8", None, None, None, None),
    ("E12", "C2", "Food", "A", 5.0, None, None, "Cash", 5.0, "Food_5", "A", None, None, None),
    ("E13", "C3", "Food", None, None, 0.0, 0.0, "Cash", None, "Food_", None, None, 0, None),
    ("E14", "C3", "Food", "Z", 6.5, 2.0, 99.0, "Cash", 6.5, "Food_6.5", "Z", None, 2, 13.0),
    ("E15", "C3", "Patisserie", "D", None, None, None, "Cash", None, "Patisserie_", "D", 1, 1, None),
    ("E16", "C3", "Patisserie", None, None, None, None, "Cash", None, "Patisserie_", "D", 1, 1, None),
    ("E17", "C4", "Beverages", "E", 0.1, 1.0, 0.1, "Cash", 0.1, "Beverages_0.1", "E", None, 1, 0.1),
    ("E18", "C4", "Beverages", None, None, 3.0, 0.3, "Cash", 0.1, "Beverages_0.1", "E", None, 3, 0.3),
]


def _raw(spark, rows):
    return spark.createDataFrame(rows, SHOP_TXNS)


def _edge_raw(spark):
    return _raw(spark, [(*c[:8], "Store", D, None, D) for c in CASES])


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_cleaning_edge_rows(spark):
    clean = {r["transaction_id"]: r for r in cleaning.clean_sales(_edge_raw(spark)).collect()}
    for case in CASES:
        tid, price, key, item, imputed, combined, total = case[0], *case[8:]
        row = clean[tid]
        assert _close(row["price_per_unit"], price), tid
        assert row["category_price_per_unit"] == key, tid
        assert row["item"] == item, tid
        assert row["imputed_quantity"] == imputed, tid
        assert row["quantity_combined"] == combined, tid
        assert _close(row["imputed_total_spent"], total), tid


def test_cleaning_edge_rows_without_broadcast(spark):
    """The shuffled path (lookups too large to broadcast) gives the same rows."""
    small = cleaning.clean_sales(_edge_raw(spark)).collect()
    big = cleaning.clean_sales(_edge_raw(spark), max_broadcast_rows=0).collect()
    assert sorted(map(tuple, small), key=str) == sorted(map(tuple, big), key=str)


def test_impute_by_category_edge_rows(spark):
    got = {
        r["transaction_id"]: r["imputed_quantity"]
        for r in cleaning.impute_quantity_by_category(cleaning.clean_sales(_edge_raw(spark))).collect()
    }
    assert got == {
        "E07": 2, "E11": 2, "E08": 4, "E09": 4, "E10": 4, "E15": 1, "E16": 1, "E12": None,
    }


def test_truncation_dates_flags_and_names(spark):
    rows = [
        ("T1", "C1", "Food", "A", 1.0, 2.7, 2.7, "Cash", "Store", dt.datetime(2024, 2, 29, 23, 59, 59), True, D),
        ("T2", "C1", "Food", "A", 1.0, 2.0, 2.0, "Cash", "Store", None, False, D),
        ("T3", "C1", "Food", "A", 1.0, 2.0, 2.0, "Cash", "Store", dt.datetime(2023, 7, 23), None, D),
    ]
    out = {r["transaction_id"]: r for r in cleaning.clean_sales(_raw(spark, rows)).collect()}
    assert out["T1"]["quantity_combined"] == 2
    assert out["T1"]["transaction_date"] == dt.date(2024, 2, 29)
    assert (out["T1"]["week_day"], out["T1"]["month"]) == ("Thursday", "February")
    assert (out["T2"]["transaction_date"], out["T2"]["week_day"], out["T2"]["month"]) == (None, None, None)
    assert (out["T3"]["week_day"], out["T3"]["month"]) == ("Sunday", "July")
    assert [out[t]["discount_applied"] for t in ("T1", "T2", "T3")] == ["Yes", "No", None]


def test_price_key_prints_like_the_listed_price(spark):
    rows = [
        ("K1", "C1", "Milk Products", "M", 29.0, 1.0, 29.0, "Cash", "Store", D, None, D),
        ("K2", "C1", "Patisserie", "P", 18.5, 1.0, 18.5, "Cash", "Store", D, None, D),
        ("K3", None, None, "N", 12.5, 1.0, 12.5, "Cash", "Store", D, None, D),
    ]
    out = {r["transaction_id"]: r["category_price_per_unit"] for r in cleaning.clean_sales(_raw(spark, rows)).collect()}
    assert out == {"K1": "Milk Products_29", "K2": "Patisserie_18.5", "K3": "_12.5"}


def test_month_by_year_divides_by_transactions(spark):
    rows = [
        ("M1", "C1", "Food", "A", 5.0, 2.0, 10.0, "Cash", "Store", dt.datetime(2024, 1, 3), None, D),
        ("M2", "C1", "Food", "A", None, 2.0, None, "Cash", "Store", dt.datetime(2024, 1, 4), None, D),
    ]
    got = reports.month_by_year(cleaning.clean_sales(_raw(spark, rows))).collect()
    assert [(r["year"], r["transactions"], r["avg_spent"]) for r in got] == [(2024, 2, 5.0)]


def test_payment_groups_are_exact_and_null_counts_zero(spark):
    rows = [
        ("P1", "C1", "Food", "A", 5.0, 1.0, 5.0, "Cash", "Store", D, None, D),
        ("P2", "C1", "Food", "A", 5.0, 1.0, 5.0, "cash", "Store", D, None, D),
        ("P3", "C1", "Food", "A", 5.0, 1.0, 5.0, None, "Store", D, None, D),
    ]
    got = {r["payment_method"]: r["count_payment_method"] for r in reports.payment_summary(cleaning.clean_sales(_raw(spark, rows))).collect()}
    assert got == {"Cash": 1, "cash": 1, None: 0}


def test_rank_ties_break_by_item(spark):
    rows = [
        (f"R{i}", "C1", "Food", item, 5.0, 1.0, 5.0, "Cash", "Store", D, None, D)
        for i, item in enumerate(["C", "B", "A"])
    ]
    got = reports.top_items_per_category_by_count(cleaning.clean_sales(_raw(spark, rows)), k=2).collect()
    assert [(r["item"], r["rank"]) for r in got] == [("A", 1), ("B", 2)]


@pytest.mark.parametrize("fn", [profiling.distinct_counts, profiling.null_counts])
def test_empty_table_gives_zeros(spark, fn):
    empty = spark.createDataFrame([], SHOP_TXNS)
    row = fn(empty).first()
    assert all(v == 0 for v in row)


def test_shuffled_lookups_give_the_same_clean_table(spark, dataset):
    """With every lookup too large to broadcast, only rows needing a value are
    shuffled to the lookups; the clean table must not change."""
    from tidysales.sources.tables import shop_txns_in

    raw = shop_txns_in(spark, dataset)
    broadcast = cleaning.clean_sales(raw).collect()
    shuffled = cleaning.clean_sales(raw, max_broadcast_rows=0).collect()
    assert len(shuffled) == len(broadcast)
    assert sorted(map(tuple, shuffled), key=str) == sorted(map(tuple, broadcast), key=str)
