"""Learn text quality from labelled examples with averaged word and character n-gram vectors.

Every word has a hashed vector of its own and one for each run of three to five of its
characters; a text is the average of all of them, and a softmax over that average gives the
class. Words that repeat nearby wording add a vector that says so, as an average of
words can't tell a repeated line from prose. Training is
stochastic gradient descent in numpy over a bounded sample of labelled texts. For
scoring, the vectors collapse to one number per hash bucket, so scoring a text costs a
lookup per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.llm.words import Words, scramble, slices, split_words, window_hashes, windows_within, word_hashes

BUCKETS = 1 << 17
TRAINING_ROWS = 3000
#: Few examples are gone through more often, until so many steps are made.
MIN_STEPS = 350
GRAMS = (3, 4, 5)
#: Buckets of the two features that are not made of a word's letters.
SAME_AS_LAST, SEEN_BEFORE = BUCKETS, BUCKETS + 1


def word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each distinct word's features, and where each word's start."""
    marked = pc.binary_join_element_wise("<", vocabulary, ">", "")
    lengths = pc.utf8_length(marked).to_numpy().astype(np.int64)
    letters = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    ends = np.repeat(np.cumsum(lengths), lengths)
    owner = np.repeat(np.arange(len(vocabulary)), lengths)
    buckets = [(word_hashes(vocabulary) % np.uint64(BUCKETS)).astype(np.int64)]
    owners = [np.arange(len(vocabulary))]
    for width in GRAMS:
        at = np.flatnonzero(ends - np.arange(len(letters)) >= width)
        buckets.append((window_hashes(letters, width)[at] % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(owner[at])
    order = np.argsort(whose := np.concatenate(owners), kind="stable")
    return np.concatenate(buckets)[order], np.searchsorted(whose[order], np.arange(len(vocabulary) + 1))


def repetition(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words equal to the one before, and three-word windows that the text held before."""
    texts, row = len(words.starts) - 1, words.text_of_word()
    same = np.flatnonzero((words.codes[1:] == words.codes[:-1]) & (row[1:] == row[:-1])) + 1
    at = windows_within(words, 3)
    keys = window_hashes(scramble(words.codes + 1), 3)[at] + scramble(row[at] + 1)
    first = np.unique(keys, return_index=True)[1]
    seen = np.bincount(row[at], minlength=texts) - np.bincount(row[at[first]], minlength=texts)
    return np.bincount(row[same], minlength=texts), seen


class Model(NamedTuple):
    """Evidence for the good class per hash bucket, and its bias."""

    weight: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the good class for every text; a text without words gets the bias alone."""
        words = split_words(texts)
        row, count = words.text_of_word(), len(texts)
        features, starts = word_features(words.vocabulary)
        sums = np.concatenate([[0.0], np.cumsum(self.weight[features], dtype=np.float64)])
        total = np.bincount(row, (sums[starts[1:]] - sums[starts[:-1]])[words.codes], count)
        number = np.bincount(row, np.diff(starts)[words.codes], count)
        # Each repetition weighs as much as the features of a common word.
        for bucket, times in zip((SAME_AS_LAST, SEEN_BEFORE), repetition(words)):
            total = total + REPEAT_WEIGHT * times * self.weight[bucket]
            number = number + REPEAT_WEIGHT * times
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(number, 1) + self.bias, -30, 30)))


REPEAT_WEIGHT = 10.0


def train(texts: pa.Array, good: np.ndarray, size: int = 4, epochs: int = 4, rate: float = 20.0, batch: int = 32, seed: int = 3) -> Model:
    """Fit the vectors and the softmax layer; with one class only, the model is its share."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS + 2, size)).astype(np.float32)
    output, bias = random.normal(0, 0.5, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    words = split_words(texts)
    features, starts = word_features(words.vocabulary)
    extra = np.stack(repetition(words), 1) * REPEAT_WEIGHT
    steps = max(MIN_STEPS, epochs * -(-len(texts) // batch))
    for step in range(steps if len(texts) else 0):
        if step % -(-len(texts) // batch) == 0:
            order = random.permutation(len(texts))
        begin = step % -(-len(texts) // batch) * batch
        rows = order[begin : begin + batch]
        counted = [np.unique(words.codes[words.starts[r] : words.starts[r + 1]], return_counts=True) for r in rows]
        codes = np.concatenate([c for c, _ in counted])
        lengths = starts[codes + 1] - starts[codes]
        used = features[np.repeat(starts[codes] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())]
        times = np.repeat(np.concatenate([n for _, n in counted]), lengths).astype(np.float32)
        owner = np.repeat(np.repeat(np.arange(len(rows)), [len(c) for c, _ in counted]), lengths)
        used = np.concatenate([used, np.full(len(rows), SAME_AS_LAST), np.full(len(rows), SEEN_BEFORE)])
        times = np.concatenate([times, extra[rows, 0], extra[rows, 1]]).astype(np.float32)
        owner = np.concatenate([owner, np.arange(len(rows)), np.arange(len(rows))])
        share = times / np.maximum(np.bincount(owner, times, len(rows)), 1)[owner]
        hidden = np.stack([np.bincount(owner, share * vectors[used, k], len(rows)) for k in range(size)], 1)
        logits = hidden @ output + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = (chance - np.eye(2)[good[rows].astype(int)]) / len(rows)
        pace = rate * (1 - step / steps)
        back = error @ output.T
        output -= (pace / 20 * hidden.T @ error).astype(np.float32)
        bias -= (pace / 20 * error.sum(0)).astype(np.float32)
        for k in range(size):
            vectors[:, k] -= pace * np.bincount(used, share * back[owner, k], len(vectors)).astype(np.float32)
    side = output[:, 1] - output[:, 0]
    return Model((vectors @ side).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = TRAINING_ROWS, seed: int = 11) -> Model:
    """Train on about ``rows`` labelled texts drawn at random; only those reach the driver.

    Rows without an id, text or label are no examples. Without any example every text
    scores one half.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_good")).dropna()
    drawn = known.sample(min(1.0, rows / max(known.count(), 1)), seed)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).dropna()
    # The drawn labels are bounded by ``rows``, so every task can hold them.
    examples = texts.join(F.broadcast(drawn), "_id").toArrow().sort_by("_id")
    return train(pa.array(examples["_text"].to_pylist(), pa.string()), examples["_good"].to_numpy() > 0)


def score(text: Column, model: Model) -> Column:
    """Probability that the text is good."""

    def rate(texts: pa.Array) -> pa.Array:
        parts = [model.score(texts[a:b]) for a, b in slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return F.arrow_udf(rate, "double")(text.cast("string"))


def run_quality_model(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of two thirds of the ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
