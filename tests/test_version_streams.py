"""Streams that keep one row per transaction, against the batch jobs over the same rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tests.conftest import table_dir
from tidysales.plans import merging
from tidysales.sources.schemas import RAW_COLUMNS
from tidysales.sources.tables import feed_lines_in, shop_txns_in
from tidysales.streaming import feed_merge
from tidysales.workspace import fresh_path


def rows(df):
    return [tuple(r) for r in df.collect()]


def land(df, folder):
    """Yield after landing each third of the rows, in no particular order."""
    for number, part in enumerate(df.randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.write.parquet(f"{folder}/{number}")
        yield number


@pytest.mark.parametrize("compacted", [False, True])
def test_merged_feed_survives_restarts_and_compaction(spark, compacted):
    folder, place = table_dir("odd"), fresh_path(spark, "test_merged_feed")
    feed_merge.write_starting_table(shop_txns_in(spark, folder), f"{place}/store")
    table = feed_merge.merged_sales(f"{place}/store")
    for _ in land(feed_lines_in(spark, folder), f"{place}/landing"):
        feed_merge.start_feed_merge_stream(spark, f"{place}/landing", table.store, f"{place}/progress").awaitTermination()
        if compacted:
            table.compact(spark)
    assert_same_rows(rows(feed_merge.read_merged(spark, table.store)), rows(merging.run_upsert_feed_into_sales(spark, folder)))
