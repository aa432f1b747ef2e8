"""Dates on which daily revenue rises or falls lastingly, beyond what weekday and season explain."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysales.plans.reports import REV

# A level counts as lasting when it holds for so many days.
LASTING_DAYS = 28
# A new level differs from the old one by this factor at least, up or down.
MIN_FACTOR = 1.3
# How far a break must improve the fit, in units of the series' own day-to-day variation.
MIN_GAIN = 30.0
_ROUNDS = 10


def daily_category_revenue(clean: DataFrame) -> DataFrame:
    """Revenue of each category on each day from the table's first to its last, 0 where nothing was sold."""
    sums = clean.groupBy("category", F.col("transaction_date").alias("day")).agg(F.sum(F.coalesce(REV, F.lit(0.0))).alias("revenue")).checkpoint()
    first, last = (F.lit(day).cast("date") for day in sums.agg(F.min("day"), F.max("day")).first())
    every_day = sums.select("category").dropna().distinct().withColumn("day", F.explode(F.sequence(first, last)))
    return every_day.join(sums, ["category", "day"], "left").fillna(0.0, ["revenue"])


def _fit(revenue, usual):
    """How well a constant multiple of ``usual`` fits, up to terms that all splits share."""
    return np.where(revenue > 0, revenue * np.log(np.maximum(revenue, 1e-300) / usual), 0.0)


def _best_split(revenue: np.ndarray, usual: np.ndarray) -> tuple[int, float]:
    """The day at which two levels fit better than one, and by how much."""
    if len(revenue) < 2 * LASTING_DAYS:
        return 0, 0.0
    cuts = slice(LASTING_DAYS - 1, len(revenue) - LASTING_DAYS)
    sold, expected = np.cumsum(revenue), np.cumsum(usual)
    gains = _fit(sold[cuts], expected[cuts]) + _fit(sold[-1] - sold[cuts], expected[-1] - expected[cuts]) - _fit(sold[-1], expected[-1])
    best = int(np.argmax(gains))
    return best + LASTING_DAYS, 2 * float(gains[best])


def _level(revenue, usual, begin, end) -> float:
    return revenue[begin:end].sum() / usual[begin:end].sum()


def _is_break(revenue, usual, begin, day, end, gain, variation) -> bool:
    old, new = _level(revenue, usual, begin, day), _level(revenue, usual, day, end)
    return gain > MIN_GAIN * variation and max(old, new) >= MIN_FACTOR * min(old, new)


def _splits(revenue, usual, variation) -> list[int]:
    """Split the series where that helps most, then each part, and place every break anew between its neighbours."""
    found, open_parts = [], [(0, len(revenue))]
    while open_parts:
        begin, end = open_parts.pop()
        day, gain = _best_split(revenue[begin:end], usual[begin:end])
        if day and _is_break(revenue, usual, begin, begin + day, end, gain, variation):
            found.append(begin + day)
            open_parts += [(begin, begin + day), (begin + day, end)]
    found.sort()
    at = 0
    while at < len(found):
        begin, end = ([0, *found][at], [*found, len(revenue)][at + 1])
        day, gain = _best_split(revenue[begin:end], usual[begin:end])
        if _is_break(revenue, usual, begin, begin + day, end, gain, variation):
            found[at] = begin + day
            at += 1
        else:
            del found[at]
            at = max(0, at - 1)
    return found


def _means(revenue, expected, groups) -> np.ndarray:
    """Each day's factor: revenue over expectation in its group of days."""
    sold, due = np.bincount(groups, revenue), np.bincount(groups, expected)
    return np.maximum(np.divide(sold, due, out=np.ones_like(due), where=due > 0), 1e-6)[groups]


def find_breaks(days: pd.Series, revenue: np.ndarray) -> list[tuple[int, float]]:
    """Positions at which a new level begins, and new level over old; ``days`` are consecutive.

    Season and levels explain each other, so they are estimated in turns until the
    breaks stay where they are.
    """
    weekday, month = days.dt.dayofweek.to_numpy(), days.dt.month.to_numpy()
    usual, breaks = np.ones(len(revenue)), None
    blocks = np.arange(len(revenue)) // LASTING_DAYS
    for _ in range(_ROUNDS):
        bounds = [0, *(breaks or []), len(revenue)]
        segment = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        level = _means(revenue, usual, segment)
        by_month = _means(revenue, level * _means(revenue, level, weekday), month)
        usual = by_month * _means(revenue, level * by_month, weekday)
        near = usual * _means(revenue, usual, blocks)
        before, breaks = breaks, _splits(revenue, usual, float(np.mean((revenue - near) ** 2 / near)))
        if breaks == before:
            break
    bounds = [0, *breaks, len(revenue)]
    levels = [_level(revenue, usual, begin, end) for begin, end in zip(bounds, bounds[1:])]
    return [(day, new / old if old > 0 else None) for day, old, new in zip(breaks, levels, levels[1:])]


def revenue_breaks(daily: DataFrame, series: Sequence[str] = ("category",)) -> DataFrame:
    """The breaks of each series: ``break_date``, the first day of the new level, and ``factor``, new level over old.

    ``daily`` has one row per series and day, without gaps, in ``day`` and ``revenue``; a
    series is no longer than the calendar. ``factor`` is NULL after a level of nothing.
    Revenue below zero counts as zero. A series too short for two lasting levels has no breaks.
    """
    keys = list(series)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", ignore_index=True)
        found = find_breaks(pd.to_datetime(rows["day"]), rows["revenue"].to_numpy(float).clip(0))
        breaks = rows.loc[[day for day, _ in found], [*keys, "day"]]
        return breaks.assign(factor=pd.Series([factor for _, factor in found], breaks.index, dtype=float))

    columns = ", ".join(f"`{name}` {daily.schema[name].dataType.simpleString()}" for name in keys)
    found = daily.select(*keys, "day", "revenue").groupBy(*keys).applyInPandas(search, f"{columns}, day date, factor double")
    return found.withColumnRenamed("day", "break_date")
