"""Small consecutive numbers for the values of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id counts each partition's rows in its lower 33 bits.
_ROW_BITS = 33


def number_values(rows: DataFrame, column: str, number: str) -> DataFrame:
    """Each different value of ``column`` with a ``number`` from 0 on, without gaps.

    Every task numbers its own values; only the tasks' counts are put in order.
    """
    wide = rows.select(column).distinct().withColumn("_wide", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_wide", _ROW_BITS).alias("_task")
    before = F.sum("count").over(Window.orderBy("_task")) - F.col("count")
    starts = wide.groupBy(task).count().select("_task", before.alias("_start"))
    within = F.col("_wide") - F.shiftleft("_task", _ROW_BITS)
    numbered = wide.select("*", task).join(F.broadcast(starts), "_task")
    return numbered.select(column, (within + F.col("_start")).cast("int").alias(number))
