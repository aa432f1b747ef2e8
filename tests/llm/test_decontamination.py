"""Benchmark items in texts against aligning every item with every text. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidysales.llm.decontamination import MIN_MATCHES, MIN_SCORE, align, drop_leaks, find_leaks


def edited(draw: random.Random, words: list[str], share: float) -> list[str]:
    out = []
    for word in words:
        kind = draw.choice(["changed", "changed", "missing", "added"]) if draw.random() < share else "kept"
        out += {"changed": ["other"], "missing": [], "added": [word, "more"], "kept": [word]}[kind]
    return out


def test_finds_what_full_alignment_finds(spark):
    draw = random.Random(4)
    prose = lambda size: [f"w{draw.randrange(400)}" for _ in range(size)]
    items = {f"q-{k}": prose(draw.choice([12, 25, 40, 80])) for k in range(40)}
    texts = [[*prose(30), *edited(draw, draw.choice(list(items.values())), draw.choice([0, 0.1, 0.2, 0.3])), *prose(30)] for _ in range(300)]
    code = lambda words: np.array([hash(w) for w in words])
    reached = set()
    for k, text in enumerate(texts):
        for item, words in items.items():
            if align(code(words), code(text))[0] >= max(MIN_SCORE * len(words), min(MIN_MATCHES, len(words))):
                reached.add((k, item))
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id string, text string")).collect()}
    assert found <= reached
    assert len(found) >= 0.99 * len(reached) > 200


@pytest.mark.parametrize("first", range(3))
def test_every_third_word_changed(spark, first):
    words = [f"word{k}" for k in range(40)]
    copy = ["other" if k % 3 == first else word for k, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(copy)), (2, "nothing of this kind"), (3, None)], "doc_id long, text string").withColumn("a.b", F.lit(1))
    items = spark.createDataFrame([(7, " ".join(words))], "item_id int, text string")
    score = align(np.arange(40), np.array([-1 if k % 3 == first else k for k in range(40)]))[0]
    assert [tuple(r)[:2] for r in find_leaks(docs, items).collect()] == ([(1, 7)] if score >= 20 else [])
    assert len(drop_leaks(docs, items).collect()) == (2 if score >= 20 else 3)
