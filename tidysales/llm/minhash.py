"""Find near-duplicate documents by the share of word shingles they have in common.

A MinHash signature needs many random orders of all shingles. Here two permutations make
them all: one scatters the shingles, the other, shifted round by one place more for each
coordinate, ranks them. Texts that agree in one band of coordinates are candidates.

Edited copies of one text are often candidates of each other without being similar
enough. So candidates are not listed in pairs: those that hang together share a canopy,
whose texts come together in blocks of bounded size, and a block counts all common
shingles of its texts at once. Every link within a canopy is confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.llm.bloom import build_filter, with_possible
from tidysales.llm.components import connected_components
from tidysales.llm.words import scramble, slices, split_words, window_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Texts at 85 % similarity miss each other in all bands once in four million pairs, at 80 % once in 17,000.
BANDS, ROWS = 32, 6
#: A block holds about so many texts and shingles at most.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1 << 20
_SLICE = 1 << 20
_SETS = "struct<n:bigint,a:bigint,b:bigint,bands:array<bigint>>"


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, one text after another, and where each begins."""
    words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes, counts = word_hashes(words.vocabulary)[words.codes], np.diff(words.starts)
    runs = window_hashes(hashes, width)
    owner = words.text_of_word()
    inside = np.flatnonzero(owner[: len(runs)] == owner[width - 1 :][: len(runs)])
    found, owners = [runs[inside]], [owner[inside]]
    for few in range(1, width):
        # A text with fewer words is one shingle.
        short = np.flatnonzero(counts == few)
        found.append(window_hashes(hashes, few)[words.starts[short]])
        owners.append(short)
    values, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _permuted(places: np.ndarray) -> np.ndarray:
    """A fixed permutation of all 32-bit numbers."""
    x = places ^ (places >> np.uint32(16))
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(values: np.ndarray, starts: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``size`` coordinates per text; texts are not empty."""
    places = _permuted((scramble(values) >> np.uint64(32)).astype(np.uint32))
    out = np.empty((len(starts) - 1, size), np.uint32)
    for shift in range(size):
        out[:, shift] = np.minimum.reduceat(_permuted(places + np.uint32(shift)), starts[:-1])
    return out


def _keys(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each set that together identify it; texts are not empty."""
    return tuple(np.add.reduceat(scramble(values + np.uint64(k)), starts[:-1]).view(np.int64) for k in (1, 2))


def sets(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """``n``, the size of the text's set of shingles, ``a`` and ``b``, which identify it, and a hash per band; an empty set has no bands."""

    def compute(texts: pa.Array) -> pa.Array:
        n, a, b, bands = (np.zeros(len(texts), np.int64) for _ in range(4))
        hashes = []
        for low, high in slices(texts, _SLICE):
            values, starts = _shingles(texts[low:high], width)
            sizes = np.diff(starts)
            n[low:high], some = sizes, np.flatnonzero(sizes)
            if not len(some):
                continue
            cuts = np.append(starts[some], len(values))
            a[low + some], b[low + some] = _keys(values, cuts)
            rows = signatures(values, cuts).astype(np.uint64).reshape(len(some), BANDS, ROWS)
            # The band's number is part of its hash.
            mixed = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(some), BANDS))
            for k in range(ROWS):
                mixed = scramble(mixed * np.uint64(31) + rows[:, :, k])
            hashes.append(mixed.ravel().view(np.int64))
            bands[low + some] = BANDS
        offsets = np.concatenate([[0], np.cumsum(bands)]).astype(np.int32)
        listed = pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *hashes]))
        return pa.StructArray.from_arrays([pa.array(n), pa.array(a), pa.array(b), listed], ["n", "a", "b", "bands"])

    return F.arrow_udf(compute, _SETS)(text.cast("string"))


def _members(text: Column, width: int) -> Column:
    """The text's set itself."""

    def compute(texts: pa.Array) -> pa.Array:
        found = []
        for low, high in slices(texts, _SLICE):
            values, starts = _shingles(texts[low:high], width)
            found.append(pa.ListArray.from_arrays(starts.astype(np.int32), values.view(np.int64)))
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int64()))

    return F.arrow_udf(compute, "array<bigint>")(text.cast("string"))


def _linked(block: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the texts of a block as all their links would."""
    members = block.column("members").combine_chunks()
    sizes = pc.list_value_length(members).to_numpy().astype(np.int64)
    values, owner = members.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    _, codes, times = np.unique(values, return_inverse=True, return_counts=True)
    common = times[codes] > 1
    _, codes = np.unique(codes[common], return_inverse=True)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[common][order]
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    step = 2048
    for first in range(0, int(codes[-1]) + 1 if len(codes) else 0, step):
        low, high = np.searchsorted(codes, [first, first + step])
        part = np.zeros((len(sizes), step), np.float32)
        part[owner[low:high], codes[low:high] - first] = 1
        shared += part @ part.T
    similar = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    left = np.ones(len(sizes), bool)
    while left.any():
        root = int(np.argmax(left))
        left[root] = False
        reached = [root]
        while reached:
            near = np.flatnonzero(similar[reached.pop()] & left)
            left[near] = False
            reached += near.tolist()
            yield from ((root, int(other)) for other in near)


def _confirmed(texts: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between similar sets of ``texts(canopy, part, parts, set, members)``."""
    # Every two parts of a canopy meet in one block.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    blocks = texts.select("canopy", "part", "set", "members", other).withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def compare(block: pa.Table) -> pa.Table:
        pairs = np.array(list(_linked(block, percent)), np.int64).reshape(-1, 2)
        keys = block.column("set").combine_chunks()
        return pa.table({"a": keys.take(pa.array(pairs[:, 0])), "b": keys.take(pa.array(pairs[:, 1]))})

    key = "struct<a:bigint,b:bigint>"
    return blocks.select("canopy", "low", "high", "set", "members").groupBy("canopy", "low", "high").applyInArrow(compare, f"a {key}, b {key}")


def _links(docs: DataFrame, marked: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Links between the different sets of ``marked(own, n, set, bands)``."""
    entries = marked.select(F.col("set.a").alias("one"), F.explode("bands").alias("band"))
    met = entries.groupBy("band").agg(F.min("one").alias("first"), F.max("one").alias("last")).filter("first <> last").select("band", "first")
    roots = connected_components(entries.join(met, "band").select(F.col("one").alias("a"), F.col("first").alias("b")))
    candidates = marked.join(roots.select(F.col("node").alias("_node"), F.col("root").alias("canopy")), F.col("set.a") == F.col("_node"))
    wanted = candidates.groupBy("canopy", "set").agg(F.min("own").alias("own"), F.max("n").alias("n"))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("parts")
    wanted = wanted.checkpoint()
    wanted = wanted.join(wanted.groupBy("canopy").agg(parts), "canopy").withColumn("part", F.pmod(F.xxhash64("set"), "parts").cast("int")).checkpoint()
    # Only the texts of candidates are read again and moved.
    texts = docs.select(F.col(id_col).alias("_own"), F.col(text_col).alias("_text"))
    key = lambda own: F.xxhash64(F.lit(7), own)
    texts = with_possible(texts, key(F.col("_own")), build_filter(wanted.select(key(F.col("own")).alias("key")), "key"), "_hit").filter("_hit").drop("_hit")
    found = texts.join(wanted, F.col("_own").eqNullSafe(F.col("own"))).withColumn("members", _members(F.col("_text"), width))
    return _confirmed(found.select("canopy", "part", "parts", "set", "members"), percent)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents are linked if ``percent`` of the shingles that either has are in both;
    ``component_id`` is the smallest id that can be reached over links, the document's own
    included. ASCII letters are compared without case. A text of fewer words than a
    shingle is one shingle; null texts and those without words are linked with nothing.
    Texts of any length are compared whole. Repeated rows stay repeated, further columns are
    ignored, and an empty table gives no rows.
    """
    found = docs.select(F.col(id_col).alias("own"), sets(F.col(text_col), width).alias("found"))
    marked = found.select("own", "found.n", F.struct("found.a", "found.b").alias("set"), "found.bands").checkpoint()
    some = marked.filter("n > 0")
    roots = connected_components(_links(docs, some, id_col, text_col, width, percent)).withColumnRenamed("node", "set")
    firsts = some.groupBy("set").agg(F.min("own").alias("first")).join(roots, "set", "left").withColumn("root", F.coalesce("root", "set")).checkpoint()
    leads = firsts.join(firsts.groupBy("root").agg(F.min("first").alias("lead")), "root").select("set", "lead")
    alone = marked.filter("n = 0").select("own", "n", F.col("own").alias("lead"))
    joined = some.select("own", "n", "set").join(leads, "set").select("own", "n", "lead").union(alone)
    return joined.select(F.col("own").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("lead").alias("component_id"))


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of similar documents of every document, at 85 %; one of each group is kept."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
