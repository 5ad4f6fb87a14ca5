"""Task sizing based on row counts.

Spark sizes tasks by compressed bytes. A reading or aggregate row compresses to a few bytes but takes
about a hundred in each hash table or sort buffer, so a default-sized task can need gigabytes of memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from hazeline.runtime.lineage import materialize
from hazeline.runtime.settings import TOTALS_SETTINGS, default_settings

ROWS_PER_TASK = 1_000_000
# A task that only scans and aggregates buffers each row at most once, so it can handle more rows.
ROWS_PER_SCAN_TASK = 4_000_000
# For collect_set and collect_list, Spark sorts every row along with its key, so these tasks get fewer rows.
ROWS_PER_COLLECTING_TASK = 500_000

MAX_HOT_KEYS = 1000


def count_with_hot_keys(df: DataFrame, key: str) -> tuple[int, list]:
    """Return the row count and the non-null values of `key` with more than `ROWS_PER_COLLECTING_TASK` rows.

    Hot keys are estimated with a fixed-size sketch, so they may guide the query plan but must not affect results.
    """
    n_rows, top_keys = df.selectExpr(
        "count(*)", f"approx_top_k({key}, {MAX_HOT_KEYS}, {MAX_HOT_KEYS})"
    ).first()
    return n_rows, [
        value
        for value, count in top_keys
        if value is not None and count > ROWS_PER_COLLECTING_TASK
    ]


def repartition_by_key(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition by `key` into enough partitions for downstream steps that hold up to `n_rows` rows in total."""
    if n_rows <= ROWS_PER_TASK:
        return df.repartition(key)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(n_rows / ROWS_PER_TASK), n_cores), key)


def task_settings(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> dict[str, str]:
    """Return settings that split scans and shuffles of `n_rows` rows into tasks of about `rows_per_task` rows.

    The result is empty if one task per core is enough.
    """
    n_tasks = math.ceil(n_rows / rows_per_task)
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return {}
    n_shuffle_partitions = max(
        n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return TOTALS_SETTINGS | {
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            n_shuffle_partitions
        ),
    }


def with_bounded_scan_tasks(
    result: DataFrame, n_rows: int, *, collects: bool = False
) -> DataFrame:
    """Limit the rows per task for a query that starts by aggregating a scan of `n_rows` rows.

    If one task per core is enough, `result` is returned unchanged. Otherwise it is materialized
    eagerly, because Spark partitions a scan using the settings active at execution time.
    Set `collects` if the aggregation collects sets or lists.
    """
    settings = task_settings(
        result.sparkSession,
        n_rows,
        ROWS_PER_COLLECTING_TASK if collects else ROWS_PER_SCAN_TASK,
    )
    if not settings:
        return result
    with default_settings(result.sparkSession, settings):
        return materialize(result)
