"""Maintain the clean table while transaction rows stream in.

What a row needs only itself for (price, key, date, labels) is done once, as it arrives.
Missing items and quantities depend on donors and means that later rows can change, so
they are filled when the table is read: each read sees all rows that have arrived, and a
batch costs what its own rows cost, whatever the size of the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidysales.plans.cleaning import (
    add_calendar_names,
    add_category_price_key,
    combine_quantity,
    fill_item,
    fill_price,
    impute_quantity,
    recode_discount,
    recompute_total,
    standardize_date,
)
from tidysales.sources.batches import write_batch_part
from tidysales.sources.schemas import CLEAN_COLUMNS, CLEAN_SALES, RAW_COLUMNS, SHOP_TXNS
from tidysales.streaming.jobs import landing_stream, start_foreach_batch

FILLED_ON_READ = ("imputed_quantity", "quantity_combined", "imputed_total_spent")
ARRIVED = StructType([f for f in CLEAN_SALES.fields if f.name not in FILLED_ON_READ])


@dataclass
class CleanSink:
    """Repairs each batch's rows as far as they go alone and stores them under its batch id."""

    store: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        priced = add_category_price_key(fill_price(batch.select(*RAW_COLUMNS)))
        arrived = add_calendar_names(recode_discount(standardize_date(priced)))
        write_batch_part(arrived.select(*ARRIVED.names), self.store, batch_id)


def start_clean_stream(
    spark: SparkSession, landing: str, store: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Maintain the clean table at ``store`` from transaction rows landing in ``landing``."""
    return start_foreach_batch(landing_stream(spark, landing, SHOP_TXNS, files_per_batch), CleanSink(store), checkpoint, available_now)


def read_clean_stream(spark: SparkSession, store: str) -> DataFrame:
    """The clean table over all rows so far."""
    arrived = spark.read.schema(ARRIVED).parquet(store).select(*ARRIVED.names)
    return recompute_total(combine_quantity(impute_quantity(fill_item(arrived)))).select(*CLEAN_COLUMNS)
