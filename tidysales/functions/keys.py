"""The category-price key that links a row without an item to rows that name one."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_text(price: Column) -> Column:
    """Print a price with four decimals, then drop trailing zeros and a bare point.

    29.0 prints as ``29`` and 12.5 as ``12.5``. Rounding to four decimals first means a
    price derived by division (0.3 / 3 = 0.09999999999999999) prints like the listed
    price it stands for (``0.1``), so the key matches across rows. NULL stays NULL.
    """
    fixed = F.format_string("%.4f", price)
    return F.when(price.isNotNull(), F.regexp_replace(fixed, r"\.?0+$", ""))


def category_price_key(category: Column, price: Column) -> Column:
    """``<category>_<price text>``, printing a NULL part as the empty string."""
    return F.concat(
        F.coalesce(category, F.lit("")), F.lit("_"), F.coalesce(price_text(price), F.lit(""))
    )
