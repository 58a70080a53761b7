"""Spark session setup for the command line.

Jobs accept any session and return the same rows regardless of its time zone or partition count. These settings
only improve performance and stability on large, skewed data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Prefer a shuffled hash join to a sort-merge join when runtime statistics show all of one side's partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams never drop late rows, so their state has to live on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Listing a few months of daily partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Repeated loads and micro-batches run the same plans; these two settings let them reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression adds significant planning time for wide reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("stockroute").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count for steps that AQE does not resize, capped at the core count in local mode."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    sc = spark.sparkContext
    return (
        min(shuffle_partitions, sc.defaultParallelism)
        if sc.master.startswith("local")
        else shuffle_partitions
    )
