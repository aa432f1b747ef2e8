"""Reject low-quality texts with a cascade of rules, the best rejection per cost first.

Every rule reads a few measures of a text. A sample of the table shows what each rule
costs and how much it rejects; rules then run in order of rejection per cost, and a text
that one rule rejects is never measured for the next. The order changes the time only:
a text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.llm.words import Words, count_ascii, scramble, slices, split_words, window_hashes, windows_within

SAMPLE_ROWS = 2000
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Texts:
    """A batch of texts with the measures taken of it so far."""

    def __init__(self, texts: pa.Array):
        self.texts = pc.fill_null(texts, "")
        self.known: dict[str, np.ndarray] = {}
        self.split: Words | None = None

    def __len__(self) -> int:
        return len(self.texts)

    def words(self) -> Words:
        self.split = self.split or split_words(self.texts)
        return self.split

    def measure(self, name: str) -> np.ndarray:
        if name not in self.known:
            self.known[name] = np.asarray(MEASURES[name](self), np.int64)
        return self.known[name]

    def only(self, rows: np.ndarray) -> Texts:
        """The texts where ``rows`` is true, with what is known of them."""
        rest = Texts(self.texts.filter(pa.array(rows)))
        rest.known = {name: values[rows] for name, values in self.known.items()}
        if self.split:
            sizes = np.diff(self.split.starts)
            starts = np.concatenate([[0], np.cumsum(sizes[rows])])
            rest.split = Words(self.split.codes[np.repeat(rows, sizes)], self.split.vocabulary, starts)
        return rest


def _lines(batch: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each line that holds a word: its text's row, and a code that equal lines share."""
    lists = pc.split_pattern(batch.texts, "\n")
    flat = lists.flatten()
    rows = pc.list_parent_indices(lists).to_numpy()
    filled = pc.greater(pc.binary_length(pc.ascii_trim(flat, SPACES)), 0)
    return rows[filled.to_numpy(zero_copy_only=False)], flat.filter(filled).dictionary_encode().indices.to_numpy()


def _repeated_lines(batch: Texts) -> np.ndarray:
    rows, codes = _lines(batch)
    each = np.bincount(rows, minlength=len(batch))
    distinct = np.unique(rows.astype(np.int64) << 32 | codes) >> 32
    return each - np.bincount(distinct, minlength=len(batch))


def _repeated_words(batch: Texts) -> np.ndarray:
    """Words inside a three-word window that the same text holds twice or more."""
    words = batch.words()
    at = windows_within(words, 3)
    row = words.text_of_word()
    if not len(at):
        return np.zeros(len(batch), np.int64)
    keys = scramble(window_hashes(scramble(words.codes + 1), 3)[at] + scramble(row[at] + 1))
    _, group, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    starts = at[sizes[group] > 1]
    covered = np.zeros(len(words.codes), bool)
    for shift in range(3):
        covered[starts + shift] = True
    return np.bincount(row[covered], minlength=len(batch))


#: What can be measured of each text; all are whole numbers.
MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {
    "n_words": lambda b: np.diff(b.words().starts),
    "word_chars": lambda b: pc.utf8_length(b.texts).to_numpy() - count_ascii(b.texts, SPACES),
    "n_symbols": lambda b: count_ascii(b.texts, SYMBOLS),
    "n_capitals": lambda b: count_ascii(b.texts, UPPER),
    "n_lines": lambda b: np.bincount(_lines(b)[0], minlength=len(b)),
    "n_dup_lines": _repeated_lines,
    "n_repeat_words": _repeated_words,
}


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Texts], np.ndarray]


#: A text fails on any of these.
RULES = (
    Rule("too_few_words", lambda b: b.measure("n_words") < 50),
    Rule("repeated_words", lambda b: 100 * b.measure("n_repeat_words") > 50 * b.measure("n_words")),
    Rule("many_symbols", lambda b: 10 * b.measure("n_symbols") > b.measure("n_words")),
    Rule("mostly_capitals", lambda b: 10 * b.measure("n_capitals") > 3 * b.measure("word_chars")),
    Rule("repeated_lines", lambda b: 2 * b.measure("n_dup_lines") > b.measure("n_lines")),
    Rule("very_long_words", lambda b: b.measure("word_chars") > 20 * b.measure("n_words")),
)


class Estimate(NamedTuple):
    """What a sample showed of a rule."""

    name: str
    seconds_per_text: float
    rejected_share: float


def estimate(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> list[Estimate]:
    """Cost and rejections of each rule alone, over a random sample of about ``sample_rows`` rows."""
    rows = docs.count()
    sample = docs.select(F.col(text_col).cast("string").alias("text")).sample(min(1.0, sample_rows / max(rows, 1)), seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rule in rules:
                rule.rejects(Texts(batch["text"][:1]))  # what a first call sets up is not the rule's cost
            for number, rule in enumerate(rules):
                began = time.thread_time()
                rejected = int(rule.rejects(Texts(batch["text"])).sum())
                yield pa.RecordBatch.from_pylist([{"rule": number, "texts": len(batch["text"]), "rejected": rejected, "seconds": time.thread_time() - began}])

    totals = sample.mapInArrow(run, "rule long, texts long, rejected long, seconds double").groupBy("rule").agg(F.sum("texts"), F.sum("rejected"), F.sum("seconds"))
    found = {rule: (seconds / texts, rejected / texts) for rule, texts, rejected, seconds in totals.collect() if texts}
    return [Estimate(rule.name, *found.get(number, (0.0, 0.0))) for number, rule in enumerate(rules)]


def in_order(rules: Sequence[Rule], estimates: Sequence[Estimate]) -> list[Rule]:
    """Rules by rejected share per second, highest first; rules that reject nothing by cost."""
    by_name = {e.name: e for e in estimates}
    rank = lambda e: (-e.rejected_share / max(e.seconds_per_text, 1e-9), e.seconds_per_text)
    return sorted(rules, key=lambda rule: rank(by_name[rule.name]))


def verdict(text: Column, rules: Sequence[Rule], report: Sequence[str] = ()) -> Column:
    """A struct of ``kept``, ``rejected_by`` (the first rule to reject, else null) and the measures in ``report``."""
    fields = [("kept", pa.bool_()), ("rejected_by", pa.string()), *((name, pa.int64()) for name in report)]
    names = np.array([rule.name for rule in rules] + [None], object)

    def judge(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.struct(fields))]
        for low, high in slices(texts):
            batch = Texts(texts[low:high])
            measured = [batch.measure(name) for name in report]
            failed = np.full(len(batch), len(rules))
            left = np.arange(len(batch))
            for number, rule in enumerate(rules):
                if not len(left):
                    break
                bad = rule.rejects(batch)
                failed[left[bad]] = number
                if bad.any():
                    left, batch = left[~bad], batch.only(~bad)
            columns = [pa.array(failed == len(rules)), pa.array(names[failed], pa.string()), *map(pa.array, measured)]
            parts.append(pa.StructArray.from_arrays(columns, fields=[pa.field(*f) for f in fields]))
        return pa.concat_arrays(parts)

    returns = "struct<kept:boolean,rejected_by:string" + "".join(f",{name}:bigint" for name in report) + ">"
    return F.arrow_udf(judge, returns)(text.cast("string"))


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES, report: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``kept``, ``rejected_by`` and the measures in ``report`` for every row of ``docs``.

    A null text counts as empty and fails for too few words. Repeated rows and null ids
    are judged like any other, further columns are ignored, and an empty table gives no
    rows.
    """
    ordered = in_order(rules, estimate(docs, text_col, rules))
    judged = docs.select(F.col(id_col).alias("doc_id"), verdict(F.col(text_col), ordered, report).alias("found"))
    return judged.select("doc_id", "found.*")


def keep_good(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    ordered = in_order(rules, estimate(docs, text_col, rules))
    return docs.filter(verdict(docs[text_col], ordered)["kept"])


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every document, with the counts behind it."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = judge_texts(spark.read.parquet(f"{folder}/documents.parquet"), report=report)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *report, failed.alias("base_failed"), "kept", "rejected_by")
