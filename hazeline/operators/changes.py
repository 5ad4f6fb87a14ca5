"""Differences between consecutive points of a time series.

The input has one row per series and time period, such as weekly means. The length of a series is
therefore bounded by the number of calendar periods, not by the number of underlying readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_deltas(
    df: DataFrame,
    by: Sequence[str],
    time_cols: Sequence[str],
    value_col: str = "mean_aqi",
) -> DataFrame:
    """Add `delta`, the difference from the previous row's value, and `prev_<name>` for each time column.

    The previous row is the latest earlier row in the series, regardless of gaps. The added
    columns are null in the first row of each series.
    """
    window = Window.partitionBy(*by).orderBy(*time_cols)
    lag_cols = {f"prev_{name}": F.lag(name).over(window) for name in time_cols}
    return df.withColumns(
        {**lag_cols, "delta": F.col(value_col) - F.lag(value_col).over(window)}
    )


def largest_change(
    df: DataFrame,
    by: Sequence[str],
    time_cols: Sequence[str],
    value_col: str = "mean_aqi",
) -> DataFrame:
    """Return the signed `delta` of greatest magnitude in each series, breaking ties by earliest time.

    The time columns and their `prev_` counterparts identify the periods compared, and `n_points`
    is the length of the series. A single-point or constant series has delta 0 and null times.
    """
    period_cols = [*time_cols, *(f"prev_{name}" for name in time_cols)]
    delta = F.col("delta")
    candidate = F.when(
        delta != 0, F.struct((-F.abs(delta)).alias("order"), *period_cols, delta)
    )
    largest_df = (
        with_deltas(df, by, time_cols, value_col)
        .groupBy(*by)
        .agg(F.count("*").alias("n_points"), F.min(candidate).alias("best"))
    )
    return largest_df.select(
        *by,
        "n_points",
        *(f"best.{name}" for name in period_cols),
        F.coalesce("best.delta", F.lit(0.0)).alias("delta"),
    )
