"""Breaks in daily revenue, on series made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tidysales.plans.revenue_breaks import daily_category_revenue, revenue_breaks

START = dt.date(2021, 1, 1)
DAYS = 1200


def series(name, steps, seed, sales_a_day=3):
    """Daily revenue with busy weekends, a high season and new levels from the days in ``steps`` on."""
    random, rows, level = np.random.default_rng(seed), [], 1.0
    for n in range(DAYS):
        day, level = START + dt.timedelta(days=n), steps.get(n, level)
        usual = (1.5 if day.weekday() > 4 else 1.0) * (1.6 if day.month > 10 else 1.0)
        rows.append((name, day, float(random.gamma(2, 20, random.poisson(sales_a_day * usual)).sum() * level)))
    return rows


def found(spark, rows):
    breaks = {}
    for r in revenue_breaks(spark.createDataFrame(rows, "category string, day date, revenue double")).collect():
        breaks.setdefault(r.category, []).append(((r.break_date - START).days, r.factor))
    return {name: sorted(days) for name, days in breaks.items()}


def test_steps_are_found_and_seasons_are_not(spark):
    steps = {"up": {400: 2.0}, "down": {900: 0.4}, "both": {300: 3.0, 800: 1.0}, **{f"steady {n}": {} for n in range(12)}}
    breaks = found(spark, [row for seed, (name, at) in enumerate(steps.items()) for row in series(name, at, seed)])
    assert set(breaks) == {"up", "down", "both"}
    for name, factors in {"up": [2.0], "down": [0.4], "both": [3.0, 1 / 3]}.items():
        assert [day for day, _ in breaks[name]] == pytest.approx(list(steps[name]), abs=21)
        assert [factor for _, factor in breaks[name]] == pytest.approx(factors, rel=0.2)


def test_odd_series(spark):
    days = [START + dt.timedelta(days=n) for n in range(200)]
    rows = [("none", day, 0.0) for day in days] + [("flat", day, 5.0) for day in days] + [("short", day, 9.0 * n) for n, day in enumerate(days[:40])]
    rows += [("new", day, 5.0 * (n >= 100)) for n, day in enumerate(days)] + [(None, day, -1.0) for day in days]
    assert found(spark, rows) == {"new": [(100, None)]}


def test_days_without_sales_count_as_zero(spark):
    rows = [("a", START, 2.0), ("a", START, None), ("b", START + dt.timedelta(days=2), 3.0), (None, START + dt.timedelta(days=3), 1.0)]
    clean = spark.createDataFrame(rows, "category string, transaction_date date, imputed_total_spent double")
    daily = {(r.category, (r.day - START).days): r.revenue for r in daily_category_revenue(clean).collect()}
    assert daily == {(c, n): {("a", 0): 2.0, ("b", 2): 3.0}.get((c, n), 0.0) for c in "ab" for n in range(4)}
    empty = daily_category_revenue(clean.limit(0))
    assert revenue_breaks(empty).count() == 0
