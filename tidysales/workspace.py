"""Where jobs keep what they write between steps.

Intermediate tables, stream checkpoints and job outputs that have no explicit target
go under the shared folder the session names in ``spark.checkpoint.dir``, so that
every executor can read them back after a lost task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Prefers the ``spark.checkpoint.dir`` setting; falls back to the directory given
    to ``SparkContext.setCheckpointDir``. Raises when neither is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors before running jobs"
        )
    return root.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, e.g. for a job's output table."""
    return "/".join([shared_root(spark), "tidysales", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return job_path(spark, *parts, uuid.uuid4().hex)


def stored(rows: DataFrame, name: str = "steps") -> DataFrame:
    """``rows`` written to a new folder under the shared one and read back.

    Loops need this instead of ``checkpoint()``, which keeps the size that Spark expected:
    estimates of joins multiply round after round, until the driver runs out of memory on
    the number alone. A stored table has its true size.
    """
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
