"""Arithmetic that never fails a job on one bad row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is 0."""
    return F.try_divide(numerator, denominator)


def round_half_away(c: Column, scale: int = 0) -> Column:
    """Round halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(c, scale)


def truncate_to_int(c: Column) -> Column:
    """Drop the fraction (2.7 -> 2). Values outside the int range or NaN give NULL."""
    return c.try_cast("int")
