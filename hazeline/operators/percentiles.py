"""Exact percentiles of 32-bit integers, computed from a histogram."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram_percentiles(
    histogram: DataFrame,
    by: Sequence[str],
    value: str,
    weight: str,
    percents: Sequence[int],
) -> DataFrame:
    """Return each group's total `weight` and the smallest value whose cumulative weight reaches each percent.

    The cumulative weight is computed in two levels, across and within blocks of values that share
    their upper 16 bits. This limits every window partition to 65,536 rows for any distribution.
    """
    counts = histogram.groupBy(*by, value).agg(F.sum(weight).alias("_weight"))
    counts = counts.withColumn(
        "_block", F.struct(*by, F.shiftright(value, 16).alias("number"))
    )
    group_window = Window.partitionBy(*(F.col("_block")[name] for name in by))
    block_offsets = (
        counts.groupBy("_block")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_block",
            (
                F.sum("_weight").over(group_window.orderBy("_block.number"))
                - F.col("_weight")
            ).alias("_before"),
            F.sum("_weight").over(group_window).alias(weight),
        )
    )
    block_cumsum = F.sum("_weight").over(Window.partitionBy("_block").orderBy(value))
    cumsums = counts.join(block_offsets, "_block").withColumn(
        "_running", F.col("_before") + block_cumsum
    )
    reached = {p: F.col("_running") * 100 >= F.col(weight) * p for p in percents}
    return cumsums.groupBy(*by, weight).agg(
        *(F.min(F.when(reached[p], F.col(value))).alias(f"p{p}") for p in percents)
    )
