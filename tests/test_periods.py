"""Estimated customers of a period against exact counts."""

from __future__ import annotations

import datetime as dt

from tests.conftest import duck_for
from tidysales.plans import periods
from tidysales.sources.tables import shop_txns_in
from tidysales.workspace import fresh_path


def close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (2 if exact < 20 else 0.1 * exact)


def test_every_range_of_months_is_close(spark, dataset):
    exact = {row[:2]: row[2] for row in duck_for(dataset).execute(periods.CUSTOMERS_OVER_ANY_PERIOD_SQL).fetchall()}
    found = {(r.from_month, r.to_month): r.est_customers for r in periods.run_customers_over_any_period(spark, dataset).collect()}
    assert found.keys() == exact.keys()
    assert all(close(found[k], exact[k]) for k in exact)


def test_late_and_repeated_sales(spark, dataset):
    sales, store = shop_txns_in(spark, dataset), fresh_path(spark, "days")
    late = sales.filter("day(transaction_date) % 3 = 0")
    periods.add_sales(sales.filter("day(transaction_date) % 3 <> 0"), store)
    periods.add_sales(late, store)
    once = sorted(map(tuple, periods.customers_per_range_of_months(periods.read_days(spark, store)).collect()))
    periods.add_sales(late, store)
    assert sorted(map(tuple, periods.customers_per_range_of_months(periods.read_days(spark, store)).collect())) == once
    first, last = dt.date(2023, 2, 11), dt.date(2023, 5, 7)
    exact = sales.filter(f"date(transaction_date) between '{first}' and '{last}'").select("customer_id").dropna().distinct().count()
    assert close(periods.customers_between(periods.read_days(spark, store), first, last), exact)
    assert periods.customers_between(periods.read_days(spark, store), dt.date(1999, 1, 1), dt.date(1999, 2, 1)) == 0


def test_no_sales(spark, dataset):
    store = fresh_path(spark, "days")
    periods.add_sales(shop_txns_in(spark, dataset).limit(0), store)
    assert periods.customers_per_range_of_months(periods.read_days(spark, store)).collect() == []
