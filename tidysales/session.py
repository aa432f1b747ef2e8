"""Recommended Spark settings for running the jobs on a large cluster.

The jobs set nothing themselves; apply these when building the session:

    builder = SparkSession.builder.appName("retail-cleaning")
    for key, value in cluster_conf().items():
        builder = builder.config(key, value)
"""

from __future__ import annotations


def cluster_conf(
    executors: int = 1000,
    cores_per_executor: int = 8,
    target_partition_bytes: int = 256 * 1024 * 1024,
) -> dict[str, str]:
    """Settings sized for ``executors`` × ``cores_per_executor`` task slots.

    * Input splits and shuffle partitions aim at ``target_partition_bytes`` so a task's
      data fits executor memory; adaptive execution coalesces small shuffle
      partitions towards that size and splits skewed ones (one customer can hold a
      large share of the rows).
    * The initial shuffle partition count is a few waves of the task slots, so a
      100 TB aggregation starts wide enough and is narrowed at run time.
    * Automatic broadcasts stay small; the jobs broadcast larger lookups themselves,
      and only after counting them.
    * Streaming state (one entry per transaction id for the dedupe and merge streams)
      lives in RocksDB on local disk rather than executor memory, with changelog
      checkpoints so each batch uploads only what changed.
    """
    slots = executors * cores_per_executor
    size = str(target_partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
        "spark.sql.shuffle.partitions": str(slots * 3),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Lookups are checkpointed on every run; drop their files once unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
