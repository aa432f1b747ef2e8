"""Folding of free-text labels such as payment methods and locations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidysales.functions.text import nfc

# Leading or trailing white space, Unicode-aware.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_outer_space(c: Column) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def fold_label(c: Column) -> Column:
    """Canonical form of a label: outer white space removed, lower-cased."""
    return F.lower(strip_outer_space(c))


def fold_name(c: Column) -> Column:
    """Form in which item names compare: Unicode NFC, outer white space removed, lower-cased.

    Runs in Python; apply it to distinct names, not to every row.
    """
    return fold_label(nfc(c))
