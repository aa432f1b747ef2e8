"""Calendar columns: sale date and full English day and month names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_date(ts: Column) -> Column:
    """Drop the time of day."""
    return ts.cast("date")


def week_day_name(d: Column) -> Column:
    """Full English day name, e.g. ``Monday``."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(d, "MMMM")
