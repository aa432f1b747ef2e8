"""Forecasts: better than repeating the year before, and right where the future follows the past."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tidysales.plans import cleaning, forecasting


@pytest.fixture(scope="module")
def clean(spark, dataset):
    return cleaning.run_clean_sales(spark, dataset)


def sales(spark, rows):
    """A clean table of (customer, category, date, revenue) rows made up for the test."""
    return spark.createDataFrame(rows, "customer_id string, category string, transaction_date date, imputed_total_spent double")


def mean_error(pairs):
    return sum(abs(a - b) for a, b in pairs) / len(pairs)


def test_category_forecast_beats_the_year_before(clean):
    revenue, last = defaultdict(float), 0
    for r in clean.select("category", "transaction_date", "imputed_total_spent").collect():
        month = r.transaction_date.year * 12 + r.transaction_date.month - 1
        revenue[r.category, month] += r.imputed_total_spent or 0.0
        last = max(last, month)
    rows = forecasting.category_revenue_forecast(clean).collect()
    months = {(r.category, r.year * 12 + r.month_num - 1): r for r in rows}
    categories = {c for c, _ in revenue if c is not None}
    assert len(rows) == len(months) and set(months) == {(c, last + k) for c in categories for k in range(-5, 7)}
    assert all((r.actual_revenue is None) == (m > last) and r.predicted_revenue >= 0 for (_, m), r in months.items())
    known = {key: r for key, r in months.items() if key[1] <= last}
    assert all(abs(r.actual_revenue - revenue.get(key, 0.0)) < 1e-6 for key, r in known.items())
    predicted = mean_error([(r.predicted_revenue, r.actual_revenue) for r in known.values()])
    assert predicted <= mean_error([(revenue.get((c, m - 12), 0.0), r.actual_revenue) for (c, m), r in known.items()])


def test_lifetime_value_beats_the_year_before(clean):
    last = clean.agg({"transaction_date": "max"}).first()[0]
    years = defaultdict(lambda: defaultdict(float))
    for r in clean.select("customer_id", "transaction_date", "imputed_total_spent").collect():
        years[r.customer_id][(last - r.transaction_date).days // 365] += r.imputed_total_spent or 0.0
    values, factors = forecasting.customer_lifetime_value(clean)
    rows = {r.customer_id: r for r in values.collect()}
    assert set(rows) == {c for c in years if c is not None} and factors.count() == 2
    for customer, r in rows.items():
        assert abs(r.revenue_to_date - sum(years[customer].values())) < 1e-6 and r.predicted_revenue >= 0
        assert r.lifetime_value == r.revenue_to_date + r.predicted_revenue
        assert (r.backtest_revenue is None) == (max(years[customer]) == 0)
    tested = [(r.backtest_revenue, years[c]) for c, r in rows.items() if r.backtest_revenue is not None]
    assert mean_error([(b, y[0]) for b, y in tested]) <= mean_error([(y[1], y[0]) for _, y in tested])


def test_a_repeating_season_is_forecast_exactly(spark):
    rows = [("c", kind, dt.date(2020 + m // 12, m % 12 + 1, 5), times * (100.0 + 50 * (m % 12 == peak))) for kind, times, peak in (("a", 1, 2), ("b", 3, 9)) for m in range(48)]
    for r in forecasting.category_revenue_forecast(sales(spark, rows)).collect():
        times, peak = {"a": (1, 3), "b": (3, 10)}[r.category]
        assert r.predicted_revenue == pytest.approx(times * (100.0 + 50 * (r.month_num == peak)))


def test_steady_customers_keep_their_revenue(spark):
    rows = [(f"c{k}", "a", dt.date(2023, 12, 31) - dt.timedelta(days=73 * j), 10.0 * k) for k in range(1, 8) for j in range(20)]
    values, _ = forecasting.customer_lifetime_value(sales(spark, [*rows, (None, "a", dt.date(2022, 1, 1), 5.0)]))
    assert {r.customer_id: (r.predicted_revenue, r.backtest_revenue) for r in values.collect()} == {f"c{k}": pytest.approx((50.0 * k, 50.0 * k)) for k in range(1, 8)}


def test_short_and_empty_tables(spark):
    one = sales(spark, [("c", "a", dt.date(2024, 1, 5), None), ("d", None, dt.date(2024, 1, 5), 7.0)])
    assert forecasting.category_revenue_forecast(one).count() == 12
    assert {r.backtest_revenue for r in forecasting.customer_lifetime_value(one)[0].collect()} == {None}
    assert forecasting.category_revenue_forecast(one.limit(0)).count() == 0
    assert forecasting.customer_lifetime_value(one.limit(0))[0].count() == 0
