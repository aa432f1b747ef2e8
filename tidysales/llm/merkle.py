"""A tamper-proof manifest of a dataset: a Merkle tree per group of rows, and one over the groups.

Every row is a leaf; three consecutive nodes make their parent, the last run may be
shorter. Only every fourth level is stored, cut into the aligned subtrees of at most 81
nodes that stand over one another. A proof needs the levels between, too: they are
computed again for each subtree while its proofs are taken, and not kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.llm.ordering import numbered

FANOUT = 3
STORED_EVERY = 4
SUBTREE = FANOUT**STORED_EVERY
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row, as lowercase hex: each value as its length in bytes, ``:`` and its text, null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def _parents(nodes: Column) -> Column:
    """The digests one level up."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * FANOUT + 1, FANOUT), "").cast("binary"), 256))


def _with_levels(subtrees: DataFrame) -> DataFrame:
    """The missing levels of each subtree as ``_level0`` (stored) to ``_level4`` (its top node), ``_steps`` of them real."""
    # The topmost subtree of a tree ends as soon as one node is left.
    steps = sum((F.col("size") > FANOUT**k).cast("int") for k in range(STORED_EVERY))
    out = subtrees.withColumn("_steps", steps).withColumn("_level0", F.col("nodes.digest"))
    for k in range(STORED_EVERY):
        below = F.col(f"_level{k}")
        out = out.withColumn(f"_level{k + 1}", F.when(F.col("_steps") > k, _parents(below)).otherwise(below))
    return out


def _siblings(place: Column) -> Column:
    """What joins the node at ``place`` on its way up the subtree: the digests to its left and right, per level."""
    steps = []
    for k in range(STORED_EVERY):
        level, at = F.col(f"_level{k}"), F.floor(place / FANOUT**k).cast("int")
        inside = at % FANOUT
        left = F.array_join(F.slice(level, at - inside + 1, inside), "")
        right = F.array_join(F.slice(level, at + 2, F.lit(FANOUT - 1) - inside), "")
        steps.append(F.struct(left.alias("left"), right.alias("right")))
    return F.slice(F.array(*steps), F.lit(1), F.col("_steps"))


def _store(leaves: DataFrame, target: str) -> DataFrame:
    """Write every fourth level of the trees over ``leaves(tree, position, size, digest, kept)``; returns ``tree`` and ``root``."""
    spark = leaves.sparkSession
    cut = lambda nodes, *more: (
        nodes.groupBy("tree", "size", F.floor(F.col("position") / SUBTREE).alias("subtree"))
        .agg(F.sort_array(F.collect_list(F.struct("position", "digest", *more))).alias("nodes"))
    )
    path, level = f"{target}/leaves", 0
    cut(leaves, "kept").write.parquet(path)
    while True:
        stored = spark.read.parquet(path)
        if level:
            stored = stored.filter("size > 1")
            if stored.isEmpty():
                return spark.read.parquet(f"{target}/inner").filter("size = 1").select("tree", F.col("nodes")[0]["digest"].alias("root"))
        above = _with_levels(stored).select(
            "tree", F.ceil(F.col("size") / SUBTREE).alias("size"), F.col("subtree").alias("position"), F.col(f"_level{STORED_EVERY}")[0].alias("digest")
        )
        level += 1
        path = f"{target}/inner/level={level}"
        cut(above).write.parquet(path)


def _proofs(spark: SparkSession, target: str, tops: DataFrame) -> DataFrame:
    """``kept``, ``leaf`` and ``proof`` of every leaf, with the columns of ``tops(tree, proof, ...)``, whose proofs follow on each tree's root."""
    inner = spark.read.parquet(f"{target}/inner")
    more = [c for c in tops.columns if c not in ("tree", "proof")]

    def below(subtrees: DataFrame, above: DataFrame) -> DataFrame:
        over = above.select("tree", F.col("position").alias("subtree"), F.col("proof").alias("_above"), *more)
        opened = _with_levels(subtrees.join(over, ["tree", "subtree"]))
        each = opened.select("tree", "_steps", "_above", *(f"_level{k}" for k in range(STORED_EVERY)), *more, F.posexplode("nodes").alias("_place", "node"))
        return each.select("tree", "node.*", F.concat(_siblings(F.col("_place")), "_above").alias("proof"), *more)

    known = None
    for level in range(inner.agg(F.max("level")).first()[0] or 0, 0, -1):
        stored = inner.filter(F.col("level") == level)
        roots = stored.filter("size = 1").join(tops, "tree").select("tree", F.lit(0).cast("long").alias("position"), "proof", *more)
        known = roots if known is None else roots.union(below(stored.filter("size > 1"), known).select(roots.columns))
    leaves = spark.read.parquet(f"{target}/leaves")
    if known is None:
        known = tops.withColumn("position", F.lit(0).cast("long"))
    return below(leaves, known).select("kept", F.col("digest").alias("leaf"), "proof", *more)


def write_manifest(
    docs: DataFrame, target: str, id_col: str = "doc_id", group_col: str = "source", columns: Sequence[str] = COLUMNS, keep: Mapping[str, Column] | None = None
) -> None:
    """Store the manifest of ``docs`` in the new folder ``target``.

    ``columns`` are what a leaf vouches for; the others may change unnoticed. Leaves
    stand in the order of ``id_col`` within their group, groups in the order of their
    text, null first in both. Repeated rows are leaves of their own, as are rows of nulls
    and rows with empty or very long texts, of which only digests are passed on. ``keep``
    names further values to return with each proof. An empty table has an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    kept = F.struct(F.col(id_col).alias("id"), *(value.alias(name) for name, value in (keep or {}).items()))
    leaves = docs.select(tree.alias("tree"), row_digest(columns).alias("digest"), kept.alias("kept"))
    leaves.write.parquet(f"{target}/digests")
    stored = docs.sparkSession.read.parquet(f"{target}/digests")
    roots = _store(numbered(stored, "tree", [F.col("kept.id"), F.col("digest")]), f"{target}/groups")
    groups = roots.select(F.lit("").alias("tree"), F.col("root").alias("digest"), F.struct(F.col("tree").alias("id")).alias("kept")).checkpoint()
    _store(numbered(groups, "tree", [F.col("kept.id")]), f"{target}/top")


def proofs(spark: SparkSession, target: str) -> DataFrame:
    """One row per leaf of a stored manifest: ``id``, ``leaf``, ``subroot``, ``root``, ``proof`` and the kept values.

    ``proof`` lists, from the leaf to the root, the digests left and right of the node;
    :func:`fold` turns it and a leaf into the root that they imply.
    """
    top = spark.read.parquet(f"{target}/top/inner").filter("size = 1").select("tree", F.col("nodes")[0]["digest"].alias("root"), F.expr("array()").cast("array<struct<left:string,right:string>>").alias("proof"))
    groups = _proofs(spark, f"{target}/top", top).select(F.col("kept.id").alias("tree"), F.col("leaf").alias("subroot"), "root", "proof")
    return _proofs(spark, f"{target}/groups", groups).select("kept.*", "leaf", "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]).cast("binary"), 256))


def siblings_digest(proof: Column) -> Column:
    """One digest over all digests of a proof, in their order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "").cast("binary"), 256)
