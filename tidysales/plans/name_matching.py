"""Find the catalogue item behind a mistyped name.

Two names that differ by k edits have one of k + 1 parts of either in common, at most k
places apart. So catalogue names are cut into parts, typed names look their own pieces up
among them, and only names that share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidysales.functions.labels import fold_name

MAX_EDITS = 2


def _cut(length: Column, part: Column, parts: int) -> Column:
    """Where the ``part``-th of ``parts`` even parts of a name begins, counted from 0."""
    return F.floor(part * length / parts).cast("int")


def match_names(names: DataFrame, catalog: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``names(category, typed_name)`` with ``item_id`` of the nearest catalogue item of that category and its distance in ``edits``.

    Names compare in Unicode NFC, without case and outer white space. Ties go to the least
    ``item_id``; names with no item within ``max_edits``, or without a category, get nulls.
    """
    parts, numbers = max_edits + 1, F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part")
    listed = catalog.select("category", "item_id", fold_name(F.col("item")).alias("listed"))
    cut = listed.withColumn("length", F.length("listed")).select("*", numbers)
    begin, end = _cut(F.col("length"), F.col("part"), parts), _cut(F.col("length"), F.col("part") + 1, parts)
    index = cut.withColumn("piece", F.substr("listed", begin + 1, end - begin))

    folded = names.withColumn("typed", fold_name(F.col("typed_name")))
    size = F.length("typed")
    probes = folded.dropna(subset=["category", "typed"]).select("category", "typed").distinct()
    probes = probes.select("*", F.explode(F.sequence(F.greatest(size - max_edits, F.lit(0)), size + max_edits)).alias("length")).select("*", numbers)
    probes = probes.withColumn("width", end - begin).select("*", F.explode(F.sequence(begin - max_edits, begin + max_edits)).alias("start"))
    probes = probes.filter((F.col("start") >= 0) & (F.col("start") + F.col("width") <= size))
    probes = probes.select("category", "typed", "length", "part", F.substr("typed", F.col("start") + 1, F.col("width")).alias("piece"))

    candidates = probes.join(index, ["category", "length", "part", "piece"]).select("category", "typed", "item_id", "listed").distinct()
    compared = candidates.withColumn("edits", F.levenshtein("typed", "listed", max_edits)).filter("edits >= 0")
    nearest = compared.groupBy("category", "typed").agg(F.min(F.struct("edits", "item_id")).alias("nearest"))
    return folded.join(nearest, ["category", "typed"], "left").select("category", "typed_name", "nearest.item_id", "nearest.edits")
