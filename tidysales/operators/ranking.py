"""Top-k rankings, within groups and overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, tie: str) -> list[Column]:
    # Highest metric first, NULL metric last; ties by name ascending, NULL name first.
    return [F.col(metric).desc_nulls_last(), F.col(tie).asc_nulls_first()]


def top_k_within(
    df: DataFrame,
    partition_cols: Sequence[str],
    metric: str,
    tie: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows 1, 2, ... within each partition and keep numbers up to ``k``.

    Run it on aggregated rows. Catalyst pushes the ``rank <= k`` limit below the
    shuffle (a per-partition group limit), so each task ships at most ``k`` rows
    per group.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*_order(metric, tie))
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).orderBy(*partition_cols, rank_col)


def top_k_overall(df: DataFrame, metric: str, tie: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` best rows overall, numbered 1 to ``k``.

    A bounded top-k (``TakeOrderedAndProject``) keeps ``k`` rows per task; only
    those ``k`` rows are numbered.
    """
    order = _order(metric, tie)
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.orderBy(rank_col)
