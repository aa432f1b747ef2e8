"""The quality query on held-out documents."""

from __future__ import annotations

import zlib

import pytest

from tests.conftest import table_dir
from tidysales.llm.quality_model import run_quality_model


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_scores_of_every_document(spark, size):
    quality = {r.doc_id: r.quality for r in spark.read.parquet(table_dir(size) + "/labels.parquet").collect()}
    rows = run_quality_model(spark, table_dir(size)).collect()
    assert len(rows) == spark.read.parquet(table_dir(size) + "/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    tested = [(r.score, quality[r.doc_id]) for r in rows if r.held_out and quality.get(r.doc_id) is not None]
    good, bad = ([score for score, label in tested if label == kind] for kind in (1, 0))
    if size != "odd":
        assert sum((g > b) + (g == b) / 2 for g in good for b in bad) > 0.95 * len(good) * len(bad) > 0
