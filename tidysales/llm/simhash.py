"""Find near-duplicate documents by SimHash fingerprints that differ in at most two bits.

Two fingerprints at two bits or fewer, cut into two halves, differ by at most one bit in
one half. Each half is therefore indexed whole and once with each of its bits left out:
linked fingerprints meet in one of these entries, and an equality join finds them, where
their distance is checked. An entry that many fingerprints share, as among the copies of
one text, is not compared pair by pair: such fingerprints are linked through the values
one bit away from them, of which two share one exactly if they differ by two bits or fewer.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.llm.components import connected_components
from tidysales.llm.words import slices

SHINGLE_WORDS = 3
MAX_BITS = 2
HALF = 32
#: Entries with more fingerprints than this are linked through shared neighbours.
CROWDED = 64
SEED = 42


def _shingle_hashes(text: bytes, width: int) -> np.ndarray:
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[k:] for k in range(width))) if len(words) >= width else [words]
    count = max(1, len(words) - width + 1)
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64, count)


def _majority(hashes: np.ndarray) -> int:
    """The value whose bits are those set in over half the hashes."""
    bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """SimHash of the text's word shingles as a long; ASCII letters are lower-cased, a text without words gives 0."""

    def compute(texts: pa.Array) -> pa.Array:
        found = []
        for low, high in slices(texts):
            lowered = pc.ascii_lower(pc.fill_null(texts[low:high], "")).cast(pa.binary())
            found += [_majority(_shingle_hashes(text, width)) for text in lowered.to_pylist()]
        return pa.array(found, pa.int64())

    return F.arrow_udf(compute, "bigint")(text.cast("string"))


def _entries(prints: DataFrame) -> DataFrame:
    """Index entries of each fingerprint: a half with one bit left out (``bit``), or none (null)."""
    bits = F.explode(F.array(F.lit(0).cast("long"), *(F.lit(1 << k if k < 63 else -(1 << 63)) for k in range(64))))
    each = prints.select("print", bits.alias("bit"))
    low = F.lit((1 << HALF) - 1)
    upper = (F.col("bit") < 0) | (F.col("bit") > low)
    in_half = F.when(upper, F.lit(1)).otherwise(F.lit(0))
    masked = F.col("print").bitwiseAND(F.bitwise_not("bit"))
    part = lambda half: F.when(half == 1, F.shiftrightunsigned(masked, HALF)).otherwise(masked.bitwiseAND(low))
    whole = each.filter("bit = 0").select("print", "bit", F.explode(F.array(F.lit(0), F.lit(1))).alias("half"))
    left_out = each.filter("bit <> 0").select("print", "bit", in_half.alias("half"))
    return whole.union(left_out).select("print", "bit", "half", part(F.col("half")).alias("rest"))


def linked_fingerprints(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``print`` at two bits or fewer."""
    key = ["bit", "half", "rest"]
    entries = _entries(prints)
    sizes = entries.groupBy(key).count().filter("count > 1")
    shared = entries.join(sizes, key).checkpoint()
    few = shared.filter(F.col("count") <= crowded).drop("count")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    # Where a bit was left out, the two sides differ in it; equal halves meet in the whole entry.
    verified = (F.col("a") < F.col("b")) & (F.bit_count(differ) <= MAX_BITS) & (differ.bitwiseAND(F.col("bit")) == F.col("bit"))
    pairs = few.withColumnRenamed("print", "a").join(few.withColumnRenamed("print", "b"), key).filter(verified).select("a", "b")
    many = shared.filter(F.col("count") > crowded).select("print").distinct()
    near = F.explode(F.array(F.col("print"), *(F.col("print").bitwiseXOR(F.lit(1 << k if k < 63 else -(1 << 63))) for k in range(64))))
    # At most 65 fingerprints lie within one bit of a value, so these groups are small.
    meeting = many.select("print", near.alias("value")).groupBy("value").agg(F.min("print").alias("a"), F.collect_list("print").alias("all"))
    stars = meeting.select("a", F.explode("all").alias("b")).filter("a <> b")
    return pairs.union(stars).distinct()


def _with_leads(marked: DataFrame) -> DataFrame:
    """The rows of ``marked(own, print)`` with ``lead``, the smallest ``own`` that linked fingerprints reach."""
    distinct = marked.groupBy("print").agg(F.min("own").alias("first")).checkpoint()
    roots = connected_components(linked_fingerprints(distinct.select("print"))).withColumnRenamed("node", "print")
    grouped = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    grouped = grouped.checkpoint()
    smallest = grouped.groupBy("root").agg(F.min("first").alias("lead"))
    classes = grouped.join(smallest, "root").select("print", "lead")
    return marked.join(classes, "print")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over linked fingerprints, the
    document's own included. Texts without words, null ones too, share fingerprint 0 and
    link like any other. Repeated rows stay repeated, null ids are no candidates for
    ``component_id``, further columns are ignored, and an empty table gives no rows.
    """
    marked = docs.select(F.col(id_col).alias("own"), fingerprint(F.col(text_col), width).alias("print")).checkpoint()
    return _with_leads(marked).select(F.col("own").alias("doc_id"), F.col("print").alias("fingerprint"), F.col("lead").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, with all its columns.

    It is the row with the smallest id, rows without an id coming last. Among different
    texts under that id a hash of the text decides, and of rows equal in both any one stays.
    """
    text_hash = F.xxhash64(F.col(text_col).cast("string"))
    own = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("own_id"), text_hash.alias("own_hash"))
    ranked = _with_leads(docs.select(own.alias("own"), fingerprint(F.col(text_col)).alias("print")).checkpoint())
    counted = ranked.groupBy("own", (F.col("own") != F.col("lead")).alias("copy")).agg(F.count("*").alias("times"))
    listed = counted.filter("copy or times > 1").select("own.own_id", "own.own_hash", "copy").checkpoint()
    same = lambda other: docs[id_col].eqNullSafe(other["own_id"]) & (F.xxhash64(docs[text_col].cast("string")) == other["own_hash"])
    single = docs.join(listed, same(listed), "left_anti")
    repeated = listed.filter("not copy")
    if repeated.isEmpty():
        return single
    rows = docs.join(repeated, same(repeated), "left_semi").groupBy(F.col(id_col), text_hash).agg(F.first(F.struct(*docs.columns)).alias("one_row"))
    return single.union(rows.select("one_row.*"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
