"""Turn raw documents into packed training sequences, one stored stage after another.

Each stage reads what the one before it wrote, so a lost executor or a restart repeats
one stage at most. All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidysales.llm.decontamination import drop_leaks
from tidysales.llm.packing import VOCABULARY, pack, write_buckets
from tidysales.llm.personal_data import mask_personal_data
from tidysales.llm.quality_rules import keep_good
from tidysales.llm.simhash import drop_near_duplicates
from tidysales.workspace import fresh_path


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data masked."""
    return mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of token ids."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality rules", good_texts),
    ("near-duplicates", distinct_texts),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``documents`` in ``folder``; results are stored in the checkpoint folder, sequences by length."""
    docs, target = spark.read.parquet(f"{folder}/documents.parquet"), fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return write_buckets(STAGES[-1][1](spark, docs, folder), f"{target}/{len(STAGES) - 1}")
