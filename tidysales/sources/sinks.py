"""Writers. Every write replaces its target, so a rerun never appends twice.

A table that :func:`write_table` writes is a folder of versions. A new version becomes the
current one only when all of it is stored, by one more row in a small list of versions. So
readers never see half a table, and a write that fails leaves the one before as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.sources.batches import read_if_exists

_VERSIONS = "number bigint, version string"


def _current(spark: SparkSession, path: str) -> tuple[int, str | None]:
    listed = read_if_exists(spark, f"{path}/versions", _VERSIONS)
    latest = listed and listed.agg(F.max(F.struct("number", "version")).alias("latest")).first().latest
    return (latest.number, latest.version) if latest else (0, None)


def write_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as the current version of the table at ``path``.

    ``df`` may read the version that it replaces. Earlier versions stay on disk. Of two
    writers at the same time, one version wins as a whole.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{path}/data/{version}")
    entry = spark.range(1).select(F.lit(_current(spark, path)[0] + 1).cast("bigint").alias("number"), F.lit(version).alias("version"))
    entry.coalesce(1).write.mode("append").parquet(f"{path}/versions")


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The current version of the table at ``path``, or None where :func:`write_table` never completed one."""
    version = _current(spark, path)[1]
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}/data/{version}") if version else None


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    only_written_partitions: bool = False,
) -> None:
    """Write ``df`` partitioned by ``partition_cols``.

    Rows are gathered by the partition columns, so each task writes few partition
    folders, and adaptive execution splits a large one (a month of a huge table) over
    as many tasks as its size asks for. The whole table is replaced, or with
    ``only_written_partitions`` only the partitions present in ``df``.
    """
    mode = "dynamic" if only_written_partitions else "static"
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table, cutting the lineage."""
    write_table(df, path)
    return read_table(spark, path, df.schema)
