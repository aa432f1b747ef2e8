"""Merge new versions of keyed rows into a table: the latest arrival wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidysales.operators.dedupe import ascending_nulls_last, best_per_key

# Provenance columns carried by merge candidates.
SOURCE_RANK = "_source_rank"  # 0: the table's own rows, 1: feed rows (win ties)
SOURCE_FILE = "_source_file"
SOURCE_LINE = "_source_line"


def as_table_candidates(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of the target table, tagged as the lower-priority source."""
    return table.select(
        *columns,
        F.lit(0).alias(SOURCE_RANK),
        F.lit(None).cast("string").alias(SOURCE_FILE),
        F.lit(None).cast("bigint").alias(SOURCE_LINE),
    )


def as_feed_candidates(feed_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Accepted feed rows, tagged with the file and line they came from."""
    return feed_rows.select(
        *columns,
        F.lit(1).alias(SOURCE_RANK),
        F.col("file_name").alias(SOURCE_FILE),
        F.col("line_no").alias(SOURCE_LINE),
    )


def merge_order(columns: Sequence[str], key: str, version_col: str) -> list[Column]:
    """Preference order among candidates of one key.

    Latest ``version_col`` first; on a tie a feed row beats a table row; among feed
    rows the greatest file then line wins; among table rows the first in ascending
    order of all columns, NULLs last.
    """
    rest = [c for c in columns if c not in (key, version_col)]
    return [
        F.col(version_col).desc_nulls_last(),
        F.col(SOURCE_RANK).desc(),
        F.col(SOURCE_FILE).desc_nulls_last(),
        F.col(SOURCE_LINE).desc_nulls_last(),
        *ascending_nulls_last(rest),
    ]


def merge_latest(candidates: DataFrame, columns: Sequence[str], key: str, version_col: str) -> DataFrame:
    """One row per key: the preferred candidate, provenance columns kept.

    The preference order is a total order, so merging is associative and
    idempotent: merging the same rows again, or in several batches, gives the same
    table.
    """
    return best_per_key(candidates, key, merge_order(columns, key, version_col))
