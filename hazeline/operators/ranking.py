"""Min/max, top-k and full rankings that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.partitions import row_in_partition
from hazeline.runtime.lineage import cached, checkpoint


def extremes(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's `lowest` and `highest` struct of the `order_by` columns, compared lexicographically."""
    sort_key = F.struct(*order_by)
    min_max_df = df.groupBy(*by).agg(
        F.min(sort_key).alias("lowest"), F.max(sort_key).alias("highest")
    )
    return min_max_df.where(F.col("lowest").isNotNull())


def top_k(
    df: DataFrame,
    order_by: Sequence[Column],
    k: int,
    by: Sequence[str] = (),
    name: str = "position",
    first: int = 1,
) -> DataFrame:
    """Return the top `k` rows of each group by `order_by`, numbered from `first` in the column `name`.

    Each task keeps only its local top `k` per group before the shuffle. With groups, Spark applies
    this optimization for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    ranked_df = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.where(F.col(name) <= k).withColumn(name, F.col(name) + (first - 1))


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "position",
    first: int = 1,
) -> DataFrame:
    """Assign row numbers by `order_by` within groups of any size.

    A window would sort a whole group in one task. Instead, the rows are range-partitioned and
    sorted, numbered within each partition, and offset by the group's row count in earlier
    partitions. The sorted rows are checkpointed first, so executor loss cannot change the range
    boundaries. Without groups, the result stays sorted. The `by` columns must not be null.
    """
    # Cache the input because a global sort reads it twice, first to sample the range boundaries.
    with cached(df):
        sorted_df = checkpoint(
            df.orderBy(*by, *order_by).withColumns(
                {"_range": F.spark_partition_id(), "_row": row_in_partition()}
            )
        )
    stats = sorted_df.groupBy("_range", *by).agg(
        F.count("*").alias("_size"), F.min("_row").alias("_first_row")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*by).orderBy("_range")
    ) - F.col("_size")
    offsets = stats.select(
        "_range", *by, (preceding_count - F.col("_first_row") + first).alias("_offset")
    )
    # Without groups there is only one offset per partition, so the offsets are safe to broadcast.
    joined_df = sorted_df.join(offsets if by else F.broadcast(offsets), ["_range", *by])
    return joined_df.select(*df.columns, (F.col("_row") + F.col("_offset")).alias(name))
