"""Column expressions shared by the jobs. All are built from Spark built-ins."""

from tidysales.functions.calendar import month_name, sale_date, week_day_name
from tidysales.functions.keys import category_price_key, price_text
from tidysales.functions.labels import fold_label, strip_outer_space
from tidysales.functions.numeric import round_half_away, safe_ratio, truncate_to_int

__all__ = [
    "category_price_key",
    "fold_label",
    "month_name",
    "price_text",
    "round_half_away",
    "safe_ratio",
    "sale_date",
    "strip_outer_space",
    "truncate_to_int",
    "week_day_name",
]
