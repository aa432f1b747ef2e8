"""Near-duplicates by shared shingles against comparing all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from tidysales.llm import minhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def expected(rows: list[tuple], percent: int) -> list[tuple]:
    own = {}
    for doc_id, text in rows:
        own.setdefault(shingles(text), []).append(doc_id)
    sets = [s for s in own if s]
    root = {s: s for s in sets}

    def find(s):
        while root[s] is not s:
            s = root[s]
        return s

    for k, one in enumerate(sets):
        for other in sets[:k]:
            common = len(one & other)
            if 100 * common >= percent * (len(one) + len(other) - common):
                root[find(one)] = find(other)
    lead = {}
    for s in sets:
        lead[find(s)] = min(lead.get(find(s), np.inf), *own[s])
    return [(doc_id, len(shingles(text)), lead[find(next(s for s in sets if s == shingles(text)))] if shingles(text) else doc_id) for doc_id, text in rows]


def edited(draw: random.Random, words: list[str], changes: int) -> str:
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(50)}"
    return " ".join(words)


def texts() -> list[tuple]:
    draw = random.Random(5)
    bases = [[f"w{draw.randrange(3000)}" for _ in range(size)] for size in (12, 40, 150, 400)]
    rows = [edited(draw, base, draw.randint(0, 4 + len(base) // 40)) for base in bases for _ in range(60)]
    rows += [None, "", " \n", "one", "ONE", "one two", "one two three four", "É a b c d e", "é a b c d e", " ".join(bases[2]).upper(), "long " * 300_000]
    return [(k * 3, text) for k, text in enumerate(rows)] + [(0, rows[0]), (5000, rows[7])]


@pytest.mark.parametrize("block", [1024, 16])
@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_all_pairs(spark, monkeypatch, block, percent):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", block)
    rows = texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("a.b", F.lit(1)).withColumn("set", F.lit(2))
    found = [tuple(r) for r in minhash.near_duplicates(docs, percent=percent).collect()]
    assert sorted(found) == sorted(expected(rows, percent))


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(1)
    common, own = draw.integers(0, 1 << 63, 600).astype(np.uint64), draw.integers(0, 1 << 63, 400).astype(np.uint64)
    values = np.concatenate([common, own[:200], common, own[200:]])
    one, other = minhash.signatures(values, np.array([0, 800, 1600]), 2000)
    assert abs(np.mean(one == other) - 0.6) < 0.05


def test_empty_table_and_missing_ids(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    found = minhash.near_duplicates(spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (None, None), (4, "a b c d e f")], "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == [(4, 2, 4), (None, 0, None), (None, 2, 4), (None, 2, 4)]


def test_whole_table(spark):
    folder = table_dir("sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = [tuple(r) for r in minhash.run_similar_documents(spark, folder).collect()]
    assert sorted(found) == sorted((*row, row[0] == row[2]) for row in expected(rows, 85))
