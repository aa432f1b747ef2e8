"""Token totals by source, language and tokenizer version, kept up to date by change batches.

A batch holds signed rows: a new document counts once, a deleted one minus once, and a
revised one both ways, old text and new. Each commit stores the batch's sums and then new
totals: those before plus the sums. Readers take the latest totals and add only batches
that these lack, as after a failure between the two steps.

A batch counts once however often it is committed: what is committed is not counted
again, and totals keep a list of the batches in them. Should two attempts at a batch
overlap, each stores its sums under a name of its own, of which the first counts. An
attempt that fails midway has no commit row and never counts.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.llm.tokens import tokenizer
from tidysales.llm.words import slices

GROUP = ["source", "lang", "tokenizer"]


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of the text; 0 for a null one."""

    def count(texts: pa.Array) -> pa.Array:
        encoder = tokenizer(vocabulary)
        parts = [encoder.count(texts[a:b]) for a, b in slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return F.arrow_udf(count, "bigint")(text.cast("string"))


def inserted(docs: DataFrame) -> DataFrame:
    """Change rows for new documents (or the new texts of revised ones)."""
    return docs.select("source", "lang", "text", F.lit(1).alias("sign"))


def deleted(docs: DataFrame) -> DataFrame:
    """Change rows for documents that went (or the old texts of revised ones)."""
    return docs.select("source", "lang", "text", F.lit(-1).alias("sign"))


def _read(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The table at ``path``, or an empty one where nothing was written yet."""
    try:
        return spark.read.schema(columns).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)


def committed(spark: SparkSession, store: str) -> DataFrame:
    """``batch`` and the ``attempt`` that counts for it."""
    return _read(spark, f"{store}/commits", "batch string, attempt string").groupBy("batch").agg(F.min("attempt").alias("attempt"))


def commit_batch(changes: DataFrame, store: str, batch: str, vocabulary: str, version: str) -> None:
    """Add the changes' token counts to the totals in ``store`` under the name ``batch``.

    ``changes`` has source, lang, text and sign; further columns are ignored. Null texts
    count as documents without tokens, and texts of any length are counted whole; null
    sources and languages are groups of their own. Repeated rows count each. An empty
    batch is committed and changes nothing.
    """
    spark = changes.sparkSession
    if committed(spark, store).filter(F.col("batch") == batch).isEmpty():
        _store_sums(changes, store, batch, vocabulary, version)
        _store_totals(spark, store)


def _store_sums(changes: DataFrame, store: str, batch: str, vocabulary: str, version: str) -> None:
    spark, attempt = changes.sparkSession, uuid.uuid4().hex
    counted = changes.select("source", "lang", "sign", token_count(F.col("text"), vocabulary).alias("tokens"))
    sums = counted.groupBy("source", "lang").agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    sums.select("source", "lang", F.lit(version).alias("tokenizer"), "documents", "tokens").write.parquet(f"{store}/sums/{attempt}")
    spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode("append").parquet(f"{store}/commits")


def _store_totals(spark: SparkSession, store: str) -> None:
    """Store the totals of all batches committed so far, then the list of these batches."""
    name, batches = uuid.uuid4().hex, committed(spark, store)
    _sum_up(spark, store, batches).write.parquet(f"{store}/totals/{name}")
    batches.select(F.lit(name).alias("totals"), "batch").coalesce(1).write.mode("append").parquet(f"{store}/included")


def _sum_up(spark: SparkSession, store: str, batches: DataFrame) -> DataFrame:
    """The stored totals that hold most batches, plus the sums of those that they lack."""
    included = _read(spark, f"{store}/included", "totals string, batch string")
    latest = included.groupBy("totals").count().orderBy(F.desc("count"), "totals").first()
    paths = [f"{store}/totals/{latest.totals}"] if latest else []
    lacking = batches.join(included.filter(F.col("totals") == (latest.totals if latest else "")), "batch", "left_anti")
    paths += [f"{store}/sums/{row.attempt}" for row in lacking.collect()]
    columns = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
    parts = spark.read.schema(columns).parquet(*paths) if paths else spark.createDataFrame([], columns)
    totals = parts.groupBy(GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.filter("documents <> 0 or tokens <> 0")


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` over all committed batches; groups that emptied are left out."""
    return _sum_up(spark, store, committed(spark, store))
