"""Merge delivered feed rows into the transaction table as they arrive.

Per transaction id the latest ``loaded_at`` wins, a feed row before a table row on a
tie, then the greater file name and line number: the preference of the batch merge.
The starting table is the log's first base and never passes through the stream.
Rejected lines are quarantined by a second stream over the same landing folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidysales.operators.merge import (
    SOURCE_FILE,
    SOURCE_LINE,
    SOURCE_RANK,
    as_feed_candidates,
    as_table_candidates,
    merge_order,
)
from tidysales.sources import feed
from tidysales.sources.batches import write_batch_part
from tidysales.sources.schemas import FEED_LINES, RAW_COLUMNS, SHOP_TXNS
from tidysales.streaming.jobs import landing_stream, start_foreach_batch
from tidysales.streaming.version_log import VersionLog

KEY = "transaction_id"
VERSION_SCHEMA = StructType(
    [
        *SHOP_TXNS.fields,
        StructField(SOURCE_RANK, IntegerType()),
        StructField(SOURCE_FILE, StringType()),
        StructField(SOURCE_LINE, LongType()),
    ]
)


def _latest_first() -> list[Column]:
    return merge_order(RAW_COLUMNS, KEY, "loaded_at")


def merged_sales(store: str) -> VersionLog:
    """The merged table at ``store``, with the file and line each row came from."""
    return VersionLog(store, VERSION_SCHEMA, KEY, _latest_first)


def write_starting_table(table: DataFrame, store: str) -> None:
    """Store the transactions that the feed is merged into."""
    merged_sales(store).start_from(as_table_candidates(table, RAW_COLUMNS))


@dataclass
class QuarantineSink:
    """Writes each batch's rejected lines under its batch id."""

    rejects: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_part(feed.rejected_lines(feed.classify_lines(batch)), self.rejects, batch_id)


def start_feed_merge_stream(
    spark: SparkSession, landing: str, store: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Merge arriving feed lines into the table at ``store`` by transaction id."""
    lines = landing_stream(spark, landing, FEED_LINES, files_per_batch)
    rows = as_feed_candidates(feed.accepted_rows(feed.classify_lines(lines)), RAW_COLUMNS)
    return start_foreach_batch(rows, merged_sales(store), checkpoint, available_now)


def start_quarantine_stream(
    spark: SparkSession, landing: str, rejects: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Quarantine rejected feed lines as they arrive."""
    return start_foreach_batch(landing_stream(spark, landing, FEED_LINES, files_per_batch), QuarantineSink(rejects), checkpoint, available_now)


def read_merged(spark: SparkSession, store: str) -> DataFrame:
    """The merged table as of the latest batch."""
    return merged_sales(store).read(spark).select(*RAW_COLUMNS)
