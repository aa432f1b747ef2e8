"""Stored token totals against counting the documents that are left. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pyarrow as pa

from tidysales.llm import token_totals
from tidysales.llm.packing import VOCABULARY
from tidysales.llm.tokens import tokenizer
from tidysales.workspace import fresh_path

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
COLUMNS = "source string, lang string, text string"


def totals(spark, store):
    return {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in token_totals.read_totals(spark, store).collect()}


def test_totals_equal_a_count_of_what_is_left(spark):
    draw, store, left = random.Random(7), fresh_path(spark, "test_totals"), []
    document = lambda: (draw.choice(["web", "books", None]), draw.choice(["en", None]), draw.choice([None, "", "word " * 3000, "some words é", "other"]))
    for batch in range(4):
        new, gone = [document() for _ in range(15)], [left.pop(draw.randrange(len(left))) for _ in range(batch * 3)]
        changes = token_totals.inserted(spark.createDataFrame(new, COLUMNS)).union(token_totals.deleted(spark.createDataFrame(gone, COLUMNS)))
        left += new
        if batch == 2:  # a job that failed before it stored new totals
            token_totals._store_sums(changes, store, f"b{batch}", PATH, "v1")
            token_totals._store_sums(changes, store, f"b{batch}", PATH, "v1")
        token_totals.commit_batch(changes, store, f"b{batch}", PATH, "v1")
        expected = defaultdict(lambda: (0, 0))
        for source, lang, text in left:
            documents, tokens = expected[source, lang, "v1"]
            expected[source, lang, "v1"] = (documents + 1, tokens + sum(tokenizer(PATH).count(pa.array([text or ""])).tolist()))
        assert totals(spark, store) == expected


def test_no_batch_yet(spark):
    assert totals(spark, fresh_path(spark, "test_no_totals")) == {}


def test_readers_take_stored_totals(spark):
    store = fresh_path(spark, "test_stored_totals")
    for batch in "ab":
        token_totals.commit_batch(token_totals.inserted(spark.createDataFrame([("web", "en", "one")], COLUMNS)), store, batch, PATH, "v1")
    files = token_totals.read_totals(spark, store).inputFiles()
    assert files and all("/totals/" in file for file in files)
