"""Remove passages that an earlier document holds already, down to a least length in words.

Whole windows of that length are too many to compare, as most occur once. So shorter
windows are counted first, and only where one occurs in several documents is it extended
to twice its length, until the least length is reached or nothing repeats. Of the short
windows inside a long one, only the one with the lowest hash is counted, which is the
same in every copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.llm.bloom import build_filter, probe, with_possible
from tidysales.llm.words import Words, slices, split_words, window_hashes, windows_within, word_hashes

MIN_WORDS = 13
SHORTEST = 8
#: Blocks of the filter that carries what repeats to the next length; 32 MB at most.
FILTER_BLOCKS = 1 << 22


def window_lengths(min_words: int) -> list[int]:
    """Lengths from the shortest to ``min_words``, each at most twice the one before."""
    lengths = [min_words]
    while lengths[0] > SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _lowest_inside(hashes: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    """The position of the lowest of ``count`` hashes from each position in ``at`` on."""
    best = at.copy()
    for shift in range(1, count):
        other = at + shift
        best = np.where(hashes[other] < hashes[best], other, best)
    return best


def _candidates(words: Words, min_words: int, repeated: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that may repeat, judged by what repeats at shorter lengths, and the words' hashes."""
    hashes = word_hashes(words.vocabulary)[words.codes]
    at = windows_within(words, min_words)
    for length, blocks in repeated:
        short = window_hashes(hashes, length)
        at = at[probe(short[_lowest_inside(short, at, min_words - length + 1)], blocks)]
    return at, hashes


def _windows(text: Column, length: int, min_words: int, repeated: list) -> Column:
    """Distinct hashes of the text's candidate windows of ``length`` words."""

    def search(texts: pa.Array) -> pa.Array:
        found = []
        filters = [(size, blocks.value) for size, blocks in repeated]
        for low, high in slices(texts):
            words = split_words(texts[low:high])
            at, hashes = _candidates(words, min_words, filters)
            row = words.text_of_word()[at]
            windows = window_hashes(hashes, length)
            keys = windows[_lowest_inside(windows, at, min_words - length + 1)].view(np.int64)
            cuts = np.searchsorted(row, np.arange(1, high - low))
            found += [np.unique(part) for part in np.split(keys, cuts)]
        return pa.array(found, pa.list_(pa.int64()))

    return F.arrow_udf(search, "array<bigint>")(text)


def repeated_windows(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id`` and ``windows``: hashes of its windows that a document with a smaller id holds too."""
    spark, repeated = docs.sparkSession, []
    each = lambda length: docs.select("doc_id", F.explode(_windows(F.col("text"), length, min_words, repeated)).alias("window"))
    for length in window_lengths(min_words)[:-1]:
        several = each(length).groupBy("window").count().filter("count > 1").select("window").checkpoint()
        table, blocks = build_filter(several, "window", FILTER_BLOCKS)
        placed = table.toArrow()
        bits = np.zeros(blocks, np.int64)
        bits[placed.column(0).to_numpy()] = placed.column(1).to_numpy()
        repeated.append((length, spark.sparkContext.broadcast(bits)))
    windows = each(min_words)
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.count("*").alias("times")).filter("times > 1")
    return windows.join(first, "window").filter("first < doc_id").groupBy("doc_id").agg(F.collect_set("window").alias("windows"))


def _without(text: Column, windows: Column, min_words: int) -> Column:
    def remove(texts: pa.Array, covered: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for text, windows in zip(pc.fill_null(texts, "").cast(pa.binary()), covered):
            words = text.as_py().split()
            total.append(len(words))
            if windows.is_valid:
                own = split_words(pa.array([text.as_py()], pa.binary()).cast(pa.string()))
                hashes = window_hashes(word_hashes(own.vocabulary)[own.codes], min_words)
                starts = np.flatnonzero(np.isin(hashes.view(np.int64), windows.values.to_numpy()))
                change = np.zeros(len(words) + 1, np.int64)
                change[starts] += 1
                np.subtract.at(change, starts + min_words, 1)
                stays = np.cumsum(change)[:-1] == 0
                words = [word for word, stay in zip(words, stays) if stay]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
        return pa.StructArray.from_arrays(columns, names=["text", "n_words", "n_removed"])

    return F.arrow_udf(remove, "struct<text:string,n_words:bigint,n_removed:bigint>")(text, windows)


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text`` (the words that stay, one space between), ``n_words`` and ``n_removed`` for every row.

    A word goes if a window of ``min_words`` words around it also occurs in a document
    with a smaller id; windows are those of the input. A null text has no words. Rows that
    share an id are one document: neither makes the other's words go. Rows without an id
    keep all words. Further columns are ignored, and an empty table gives no rows. Windows
    are compared by 64-bit hashes.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = repeated_windows(source, min_words).checkpoint()
    key = F.xxhash64("doc_id")
    # Texts move to the windows found in them; the filter lets the others stay where they are.
    tested = with_possible(source, key, build_filter(found.select(key.alias("key")), "key"), "possible")
    untouched = tested.filter(~F.col("possible")).select("doc_id", "text", F.lit(None).cast("array<bigint>").alias("windows"))
    touched = tested.filter("possible").join(found, "doc_id", "left").select("doc_id", "text", "windows")
    return untouched.union(touched).select("doc_id", _without(F.col("text"), F.col("windows"), min_words).alias("kept")).select("doc_id", "kept.*")


def run_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of earlier ones are removed, as counts and a digest."""
    kept = remove_repeated_text(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
