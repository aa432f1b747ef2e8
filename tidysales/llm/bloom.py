"""A blocked Bloom filter made of DataFrame operations.

The filter is a table of 64-bit blocks. Each key sets four bits of one block, so a probe
is one lookup. Its size has a fixed bound whatever the number of keys: beyond it, more
probes pass that should not, and the exact join behind the filter has more to do.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 4
#: At most this many blocks, about 50 MB when broadcast.
MAX_BLOCKS = 1 << 20
BLOCK, BITS = "_block", "_bits"


def _bits(key: Column) -> Column:
    """Four bits of a block, chosen by the upper half of the key."""
    one = F.lit(1).cast("long")
    found = F.lit(0).cast("long")
    for k in range(4):
        place = F.shiftrightunsigned(key, 40 + 6 * k).bitwiseAND(F.lit(63)).cast("int")
        found = found.bitwiseOR(F.call_function("shiftleft", one, place))
    return found


def build_filter(keys: DataFrame, key: str, max_blocks: int = MAX_BLOCKS) -> tuple[DataFrame, int]:
    """The blocks of a filter over the long column ``key``, and how many there can be; null keys are left out."""
    wanted = max(1, keys.count() // KEYS_PER_BLOCK)
    blocks = min(max_blocks, 1 << (wanted - 1).bit_length())
    placed = keys.select(F.col(key).bitwiseAND(F.lit(blocks - 1)).alias(BLOCK), _bits(F.col(key)).alias(BITS)).dropna()
    return placed.groupBy(BLOCK).agg(F.bit_or(BITS).alias(BITS)), blocks


def with_possible(rows: DataFrame, key: Column, built: tuple[DataFrame, int], name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: false only where the filter surely lacks ``key``."""
    table, blocks = built
    # The number of blocks is bounded, so the table fits every executor.
    joined = rows.withColumn("_key", key).join(F.broadcast(table), F.col("_key").bitwiseAND(F.lit(blocks - 1)) == F.col(BLOCK), "left")
    wanted = _bits(F.col("_key"))
    hit = F.coalesce(F.col(BITS).bitwiseAND(wanted) == wanted, F.lit(False))
    return joined.withColumn(name, hit).drop("_key", BLOCK, BITS)


def probe(keys: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Whether each key may be in a filter whose blocks are given as one array, as long as there can be blocks."""
    keys = keys.view(np.uint64)
    wanted = np.zeros(len(keys), np.uint64)
    for k in range(4):
        wanted |= np.uint64(1) << ((keys >> np.uint64(40 + 6 * k)) & np.uint64(63))
    found = blocks.view(np.uint64)[(keys & np.uint64(len(blocks) - 1)).astype(np.int64)]
    return found & wanted == wanted
