"""Size-checked lookup tables for joins.

A lookup side (donor items, group means, customer means, the catalogue) is written to
the shared checkpoint folder once, measured, and broadcast only when its rows and texts
fit a fixed memory budget. Larger lookups are joined with a shuffle, where adaptive
execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Memory one broadcast lookup may take on every executor.
BROADCAST_BUDGET_BYTES = 64 * 1024 * 1024
# Use the byte budget, not a number of rows.
DEFAULT_BROADCAST_ROWS = None

# A row's fixed overhead in a broadcast hash table, and a value's slot in the row.
_ROW_OVERHEAD = 32
_SLOT = 8


def _values(schema: StructType, path: str = "") -> Iterator[Column]:
    """Bytes of each value of a row, those inside structs included."""
    for field in schema.fields:
        name = f"{path}`{field.name}`"
        if isinstance(field.dataType, StructType):
            yield from _values(field.dataType, f"{name}.")
        elif isinstance(field.dataType, StringType):
            yield F.coalesce(F.octet_length(F.col(name)), F.lit(0)) + _SLOT
        else:
            yield F.lit(_SLOT)


def measure(table: DataFrame) -> tuple[int, int]:
    """Rows of ``table`` and the bytes they take in a broadcast."""
    width = sum(_values(table.schema), F.lit(_ROW_OVERHEAD).cast("bigint"))
    rows, size = table.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows, size


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table and whether it is small enough to broadcast."""

    df: DataFrame
    rows: int
    small: bool

    def side(self) -> DataFrame:
        """The lookup as a join side: broadcast when small, shuffled otherwise."""
        return F.broadcast(self.df) if self.small else self.df


def materialize_lookup(df: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> Lookup:
    """Write ``df`` to the checkpoint folder, measure it, and decide how to join it.

    It is broadcast when it fits :data:`BROADCAST_BUDGET_BYTES` or, where given, has at
    most ``max_broadcast_rows`` rows.
    """
    stored = df.checkpoint(eager=True)
    rows, size = measure(stored)
    return Lookup(stored, rows, size <= BROADCAST_BUDGET_BYTES if max_broadcast_rows is None else rows <= max_broadcast_rows)
