"""Default Spark tuning settings. They never affect results, and explicit session settings take precedence."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_SETTINGS = {
    # A high-volume county skews its join partition; split it even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables partitioned by year have few partition values, so tasks can write them without sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

CACHE_SETTINGS = {
    # Let AQE coalesce a cached aggregate's shuffle partitions, which would otherwise produce many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

TOTALS_SETTINGS = {
    # A shuffle partition of this size is about a million aggregate rows, all held in memory by the reading task.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

STREAM_SETTINGS = {
    # Streams accept arbitrarily late data, so their state must not be limited by the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return streaming settings. Each shuffle partition has a state store, so local mode uses only one per core."""
    if is_local_mode(spark):
        return {
            **STREAM_SETTINGS,
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
    return STREAM_SETTINGS


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
