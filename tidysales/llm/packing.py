"""Pack documents into training sequences of power-of-two lengths.

Each document's tokens are cut into pieces whose lengths are the binary digits of its
token count, longest first and at most ``max_length``. Every piece is a sequence of its
own, so attention never crosses documents and nothing is padded; batches are drawn from
sequences of equal length, which ``write_buckets`` stores together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.llm.tokens import tokenizer
from tidysales.llm.words import slices

END_OF_DOCUMENT = 2
MAX_LENGTH = 4096
VOCABULARY = "word_bpe_49k.json"


def piece_lengths(tokens: int, max_length: int) -> list[int]:
    """Powers of two up to ``max_length`` that add up to ``tokens``, longest first."""
    rest = tokens % max_length
    return [max_length] * (tokens // max_length) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_length: int = MAX_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """One row per sequence: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``.

    ``ids`` are little-endian unsigned 32-bit numbers; ``vocabulary`` is a tokenizer file
    that every executor can read. A null or empty text is the end token alone. Rows that
    repeat a document are packed once each, a null id is kept, other columns are ignored,
    and an empty table gives no rows. ``sequence_id`` is unique; it is stable as long as
    ``docs`` reads back in the same order, as stored tables do.
    """
    if max_length & (max_length - 1) or max_length < 1:
        raise ValueError("max_length must be a power of two")
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, start bigint, length bigint, ids binary, doc_tokens bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary)
        for batch in batches:
            for low, high in slices(batch["text"]):
                texts = batch["text"][low:high]
                ids, starts = encoder.encode(texts)
                rows, begins, lengths, parts, totals = [], [], [], [], []
                for row in range(len(texts)):
                    own = np.append(ids[starts[row] : starts[row + 1]], end_id).astype("<u4").tobytes()
                    total, begin = len(own) // 4, 0
                    for length in piece_lengths(total, max_length):
                        rows.append(low + row)
                        begins.append(begin)
                        lengths.append(length)
                        parts.append(own[4 * begin : 4 * (begin + length)])
                        totals.append(total)
                        begin += length
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(begins, pa.int64()), pa.array(lengths, pa.int64()), pa.array(parts, pa.binary()), pa.array(totals, pa.int64())],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    return source.mapInArrow(cut, schema).withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> DataFrame:
    """Store sequences in one folder per length, from which batches of equal length are read; returns them as stored."""
    sequences.write.partitionBy("length").parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path).select(sequences.columns)


def placement() -> list[Column]:
    """Where each piece lies and a checksum of its ids, without the ids."""
    columns = [F.col(c) for c in ("doc_id", "start", "length")]
    return [*columns, F.crc32("ids").alias("ids_crc32"), F.col("doc_tokens"), F.col("sequence_id"), F.lit(0).cast("long").alias("offset")]


def run_pack_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary).select(*placement())
