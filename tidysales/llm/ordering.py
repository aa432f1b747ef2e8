"""Number the rows of each group in order, without bringing a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, order: Sequence[str | Column]) -> DataFrame:
    """``rows`` with ``position``, counted from 0 in ``order`` within ``group``, and the group's ``size``.

    The rows are sorted over all partitions, so that a large group spreads over many of
    them; each partition then counts on from where the one before it stopped. ``rows``
    are read twice and must be stored. Null groups are one group. Rows that are equal in
    ``order`` share out their positions in any way.
    """
    # The last sort key spreads rows that are equal in all others.
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())
    spread = tied.repartitionByRange(group, *order, "_tie").sortWithinPartitions(group, *order, "_tie").drop("_tie")
    placed = spread.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)).checkpoint()
    # One row per partition and group.
    counts = placed.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    before = F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"), "_first", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_rows").over(whole).alias("size")
    )
    joined = placed.join(starts, placed[group].eqNullSafe(starts["_group"]) & (F.col("_part") == F.col("_of")))
    return joined.withColumn("position", F.col("_row") - F.col("_first") + F.col("_before")).drop("_row", "_part", "_group", "_of", "_first", "_before")
