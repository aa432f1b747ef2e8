"""Unicode text helpers that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column) -> Column:
    """Unicode NFC normalisation (composed accents), Arrow-batched.

    Spark has no built-in for it, so it runs in Python; apply it to distinct
    values (a few per item), not to every transaction row.
    """
    return _nfc(c)
