"""Detection of consecutive runs in a series (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_run_ids(
    df: DataFrame,
    by: Sequence[str],
    start: Column,
    max_gap: int,
    end: Column | None = None,
) -> DataFrame:
    """Add `run`, a 1-based ID for each maximal run within a series.

    Rows are numeric points at `start`, or possibly overlapping intervals from `start` to `end`. A row
    continues a run if it starts at most `max_gap` after the maximum end of all preceding rows. Each
    series is processed by a single task, so aggregate it to calendar periods first.
    """
    window = Window.partitionBy(*by).orderBy("_start", "_end")
    prev_max_end = F.max("_end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_run_start = F.coalesce(F.col("_start") - prev_max_end > max_gap, F.lit(True))
    return (
        df.withColumns({"_start": start, "_end": start if end is None else end})
        .withColumn("_opens", is_run_start.cast("int"))
        .withColumn("run", F.sum("_opens").over(window))
        .drop("_start", "_end", "_opens")
    )
