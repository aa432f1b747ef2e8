"""Find passages of evaluation benchmarks in training texts, edited copies included.

A text that shares a seed with an item is aligned with it around that place
(Smith-Waterman), which tolerates changed, added and missing words. A seed is three words
in a row, or two, a gap of one word, and a third. A copy with changed words that reaches
the score keeps two of three words, so somewhere four of five, and with them a seed. Every
seed of an item counts, as an edited copy may keep any of them. Stretches with too few of an item's words
to reach the score are passed over. Benchmarks are taken in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.llm.words import scramble, slices, split_words, word_hashes

#: The words that make a seed, counted from its first.
SEEDS = ((0, 1, 2), (0, 1, 3))
MIN_SCORE = 0.5
MIN_MATCHES = 8
BLOCK_BYTES = 8 << 20
#: Words looked up at a time.
LOOKUPS = 1 << 20
_MATCH = pa.struct([("item_id", pa.string()), ("score", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())])


class Items(NamedTuple):
    """Benchmark items as hashed words, and which item and place each seed stands for."""

    ids: list[str | None]
    words: list[np.ndarray]
    sizes: np.ndarray
    seeds: np.ndarray
    owners: np.ndarray
    places: np.ndarray


def _plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without case and punctuation, and where each text's start."""
    words = split_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", "")
    hashes = word_hashes(plain)
    filled = pc.greater(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False)[words.codes]
    before = np.concatenate([[0], np.cumsum(filled)]).astype(np.int64)
    return hashes[words.codes][filled], before[words.starts]


def _seeds(words: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """A hash of the words that a seed of this shape takes, for every place where it fits."""
    count = max(len(words) - shape[-1], 0)
    total = np.full(count, shape[-1], np.uint64)
    for k in shape:
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += words[k : k + count]
    return scramble(total)


def _all_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of all shapes and their places."""
    found = [_seeds(words, shape) for shape in SEEDS]
    return np.concatenate(found), np.concatenate([np.arange(len(f)) for f in found])


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """The benchmark in blocks of about ``BLOCK_BYTES`` of text, with every seed."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).dropna(subset=[text_col]).toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text.encode())
        if size >= BLOCK_BYTES:
            yield _items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield _items(ids, texts)


def _items(ids: list, texts: list[str]) -> Items:
    hashes, starts = _plain_words(pa.array(texts, pa.string()))
    words = [hashes[a:b] for a, b in zip(starts, starts[1:])]
    seeds, places = zip(*map(_all_seeds, words))
    owners = np.repeat(np.arange(len(words)), [len(own) for own in seeds])
    return _sorted(Items(ids, words, np.diff(starts), np.concatenate(seeds), owners, np.concatenate(places)))


def _sorted(items: Items) -> Items:
    order = np.argsort(items.seeds, kind="stable")
    return items._replace(seeds=items.seeds[order], owners=items.owners[order], places=items.places[order])


def _holders(hashes: np.ndarray, starts: np.ndarray, seeds: np.ndarray) -> set[int]:
    """Which of several texts hold a seed."""
    rows = set()
    for shape in SEEDS:
        held = np.flatnonzero(_position(_seeds(hashes, shape), seeds) >= 0)
        row = np.searchsorted(starts, held, side="right") - 1
        rows.update(row[held + shape[-1] < starts[row + 1]].tolist())
    return rows


def _position(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The first place of each value in the sorted array ``among``, or -1."""
    if not len(among):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: its score (1 per equal word, -0.5 per changed, added or missing one) and the text words it spans."""
    places = np.arange(len(text) + 1) * 0.5
    row, begin = np.zeros(len(text) + 1), np.arange(len(text) + 1)
    best = (0.0, 0, 0)
    for word in item:
        new, start = np.zeros(len(text) + 1), np.arange(len(text) + 1)
        diagonal = row[:-1] + np.where(text == word, 1.0, -0.5)
        missing = row[1:] - 0.5
        new[1:] = np.maximum(np.maximum(diagonal, missing), 0)
        start[1:] = np.where(new[1:] <= 0, start[1:], np.where(diagonal >= missing, begin[:-1], begin[1:]))
        # An added text word extends the best cell to the left at half a point each.
        reach = new + places
        top = np.maximum.accumulate(reach)
        source = np.maximum.accumulate(np.where(reach >= top, np.arange(len(reach)), 0))
        row, begin = top - places, start[source]
        end = int(np.argmax(row))
        if row[end] > best[0]:
            best = (float(row[end]), int(begin[end]), end)
    return best


def _regions(words: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Items that share a seed with a text, and about where each would begin, in steps of a quarter of its length."""
    own, places = _all_seeds(words)
    first, last = (np.searchsorted(items.seeds, own, side) for side in ("left", "right"))
    shared = np.flatnonzero(last > first)
    found, width, ahead = [np.empty(0, np.int64)], len(words) + 16, 8
    for part in np.split(shared, np.flatnonzero(np.diff(np.cumsum(last[shared] - first[shared]) // LOOKUPS)) + 1):
        count = last[part] - first[part]
        seeds = np.arange(count.sum()) + np.repeat(first[part] - np.cumsum(count) + count, count)
        owners = items.owners[seeds]
        steps = (np.repeat(places[part], count) - items.places[seeds]) // _step(items.sizes[owners])
        found.append(np.unique(owners * width + steps + ahead))
    owners, steps = np.divmod(np.unique(np.concatenate(found)), width)
    return owners, steps - ahead


def _step(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(sizes // 4, 1)


def _words_shared(hashes: np.ndarray, items: Items, owners: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """How many words of each item occur between two places of a text."""
    known, codes = np.unique(hashes, return_inverse=True)
    width = len(hashes) + 1
    places = np.sort(codes * width + np.arange(len(hashes)))
    sizes = items.sizes[owners]
    shared = [np.empty(0, np.int64)]
    for part in np.split(np.arange(len(owners)), np.flatnonzero(np.diff(np.cumsum(sizes) // LOOKUPS)) + 1):
        if not len(part):
            continue
        code = _position(np.concatenate([items.words[owner] for owner in owners[part]]), known)
        low, high = (code * width + np.repeat(np.clip(side[part], 0, len(hashes)), sizes[part]) for side in (lows, highs))
        occurs = (code >= 0) & (np.searchsorted(places, low) < np.searchsorted(places, high))
        shared.append(np.add.reduceat(occurs, np.cumsum(sizes[part]) - sizes[part], dtype=np.int64))
    return np.concatenate(shared)


def _matches_in(hashes: np.ndarray, items: Items) -> list[dict]:
    """The best alignment of each item that one text holds."""
    owners, steps = _regions(hashes, items)
    sizes = items.sizes[owners]
    # At half a point each, a match that reaches the score has at most as many added words as the item has words.
    lows = steps * _step(sizes) - sizes
    highs = lows + _step(sizes) + 3 * sizes
    # No alignment can score more than the item's words that occur here.
    enough = _words_shared(hashes, items, owners, lows, highs) >= np.maximum(MIN_SCORE * sizes, np.minimum(MIN_MATCHES, sizes))
    stretches: dict[int, list[list[int]]] = {}
    for owner, low, high in zip(owners[enough].tolist(), np.maximum(lows[enough], 0).tolist(), highs[enough].tolist()):
        own = stretches.setdefault(owner, [])
        if own and low <= own[-1][1]:
            own[-1][1] = high
        else:
            own.append([low, high])
    found = []
    for owner, own in stretches.items():
        item, best = items.words[owner], (0.0, 0, 0)
        for low, high in own:
            score, start, end = align(item, hashes[low:high])
            if score > best[0]:
                best = (score, low + start, low + end)
        if best[0] >= max(MIN_SCORE * len(item), min(MIN_MATCHES, len(item))):
            found.append({"item_id": items.ids[owner], "score": best[0] / len(item), "first_word": best[1], "last_word": best[2] - 1})
    return found


def matches(text: Column, items: Items) -> Column:
    """An array of the items found in the text: item_id, score (1 for a whole copy), first_word and last_word."""

    def search(texts: pa.Array) -> pa.Array:
        found = []
        for low, high in slices(texts):
            hashes, starts = _plain_words(texts[low:high])
            held = _holders(hashes, starts, items.seeds)
            found += [_matches_in(hashes[starts[row] : starts[row + 1]], items) if row in held else [] for row in range(high - low)]
        return pa.array(found, pa.list_(_MATCH))

    return F.arrow_udf(search, "array<struct<item_id:string,score:double,first_word:bigint,last_word:bigint>>")(text.cast("string"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``first_word`` and ``last_word`` for every item a document holds.

    Words are compared without case and punctuation and counted from 0. Null and empty
    texts hold nothing, texts of any length are searched whole, null items and those of
    fewer than three words are not looked for, item ids keep their type, repeated rows are reported each, null ids are kept, further columns are ignored,
    and empty tables give no rows.
    """
    own_id = F.col("match.item_id").cast(benchmark.schema[item_id_col].dataType).alias("item_id")
    columns = ["doc_id", own_id, "match.score", "match.first_word", "match.last_word"]
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    empty = source.select("doc_id", F.explode(F.lit(None).cast("array<struct<item_id:string,score:double,first_word:bigint,last_word:bigint>>")).alias("match")).select(*columns)
    found = None
    for items in _blocks(benchmark, item_id_col, item_text_col):
        part = source.select("doc_id", F.explode(matches(F.col("text"), items)).alias("match")).select(*columns)
        found = part if found is None else found.union(part)
    return empty if found is None else found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns.

    Rows with null or empty texts stay, equal rows stay or go together, and texts and
    items are read as in :func:`find_leaks`. Without items, all rows stay.
    """
    for items in _blocks(benchmark, item_id_col, item_text_col):
        docs = docs.filter(F.size(matches(docs[text_col], items)) == 0)
    return docs


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
