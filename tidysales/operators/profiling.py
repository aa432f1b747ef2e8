"""Column profiles: distinct values, missing values and key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: the exact number of distinct non-NULL values of each column."""
    cols = list(cols or df.columns)
    per_col = [
        df.agg(F.count_distinct(F.col(c)).alias("_n")).select(F.lit(i).alias("_col"), "_n")
        for i, c in enumerate(cols)
    ]
    stacked = per_col[0]
    for b in per_col[1:]:
        stacked = stacked.unionByName(b)
    # Twelve one-row branches folded into one wide row.
    return stacked.agg(
        *[F.coalesce(F.max(F.when(F.col("_col") == i, F.col("_n"))), F.lit(0)).alias(c) for i, c in enumerate(cols)]
    )


def approx_distinct_counts(
    df: DataFrame, cols: Sequence[str] | None = None, rsd: float = 0.02
) -> DataFrame:
    """One row: a HyperLogLog++ estimate of each column's distinct non-NULL values.

    Each value is reduced to a 64-bit hash and the columns are stacked, so a single
    sketch definition serves every column (one small aggregation buffer per column
    per task) and the shuffle carries one sketch per column and task.
    """
    cols = list(cols or df.columns)
    hashed = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("c"), F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("_v")
    )
    per_col = hashed.groupBy(F.col("_v.c").alias("c")).agg(
        F.approx_count_distinct(F.col("_v.h"), rsd).alias("n")
    )
    wide = per_col.agg(
        *[F.coalesce(F.max(F.when(F.col("c") == i, F.col("n"))), F.lit(0)).alias(c) for i, c in enumerate(cols)]
    )
    return wide


def null_counts(df: DataFrame, cols: Sequence[str] | None = None, suffix: str = "_nulls") -> DataFrame:
    """One row: the number of NULLs of each column, named ``<column><suffix>``.

    Empty strings and NaN are values, not NULLs. An empty table gives zeros.
    """
    cols = list(cols or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c + suffix) for c in cols])


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """One row: distinct non-NULL key values (``unique_fields``) and all rows (``row_count``)."""
    return df.agg(
        F.count_distinct(F.col(key)).alias("unique_fields"),
        F.count(F.lit(1)).alias("row_count"),
    )


def missing_rows(df: DataFrame, col: str) -> DataFrame:
    """Whole rows whose ``col`` is NULL; the filter reaches the Parquet scan."""
    return df.where(F.col(col).isNull())


def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: row_count, null_count and distinct_count.

    One aggregate per column (reading just that column), unioned into one job.
    """
    cols = list(cols or df.columns)
    branches = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(c).isNull()).alias("null_count"),
            F.count_distinct(F.col(c)).alias("distinct_count"),
        ).select(F.lit(c).alias("column_name"), "row_count", "null_count", "distinct_count")
        for c in cols
    ]
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out
