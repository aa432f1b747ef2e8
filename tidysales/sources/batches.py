"""Tables that streams write batch by batch, one partition per batch id.

Structured Streaming may run a micro-batch again after a failure; it then replaces its
own partition, so no row is stored twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_batch_part(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the partition of ``batch_id``, replacing an earlier attempt."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )
