"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysales.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links(a, b)``; nodes share a root if a path joins them.

    Each round, every node moves to the neighbour of the lowest rank, ranks being drawn
    anew per round, and the nodes that merged become one. Chains therefore shrink by a
    constant share as stars do, and the number of rounds follows the logarithm of the
    largest component. Every round is stored in the shared folder. Nulls and links
    of a node to itself are ignored.
    """
    left = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    moves = []
    while not left.isEmpty():
        rank = lambda node, salt=len(moves): F.struct(F.xxhash64(node, F.lit(salt)).alias("rank"), F.col(node).alias("node"))
        both = left.union(left.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(rank("b")).alias("lowest"))
        moved = stored(lowest.select(F.col("a").alias("node"), F.least("lowest", rank("a"))["node"].alias("root")), "moves")
        moves.append(moved)
        for end in ("a", "b"):
            left = left.join(moved.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        left = stored(left.select("a", "b").filter("a <> b").distinct(), "links")
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves.pop()
    while moves:
        further = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = moves.pop().join(further, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found
